"""ETL jobs that move events between warehouse layers."""
