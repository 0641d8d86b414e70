"""Reading raw folders and remote files; writing sized, committed Parquet datasets."""
