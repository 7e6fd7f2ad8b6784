"""Jobs that learn from the feed to impute missing values and correct errors."""
