"""Jobs that load and refresh the data model in the data lake, and the `star` schema view used by reports."""
