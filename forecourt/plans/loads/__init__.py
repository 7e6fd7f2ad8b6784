"""Load the staging table into either warehouse design, with validation and key assignment."""
