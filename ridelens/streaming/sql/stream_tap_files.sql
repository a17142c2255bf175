SELECT * FROM ${ingest_tap_files}
