"""Inputs and storage: raw Parquet inputs and manifests, CSV, pipe-delimited staging, load rejects, the table store."""
