"""Writers for plain directories, atomically published targets and relational databases."""
