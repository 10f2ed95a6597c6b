"""Jobs: ordered operator plans that store their tables and can be rerun."""
