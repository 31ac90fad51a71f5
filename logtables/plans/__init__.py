"""End-to-end jobs: the history backfill, the live stream, both together, and every report run over a
folder that holds the topic export and stored tables as Parquet files."""
