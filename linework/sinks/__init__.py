"""Text and Parquet writers. Each overwrites its folder and adds a success marker when done."""
