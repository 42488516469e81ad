"""Entry points that run each job and report on a dataset folder, as functions of `(spark, folder)`.

The folder contains one `<table>.parquet` per table and is never modified: jobs write to a working
warehouse in the session's scratch space. Each module has a companion `*_sql` module with the
equivalent DuckDB SQL, which the tests use as a reference.
"""

QUERY_CATEGORIES = (
    "runs",
    "loading",
    "reports",
    "bookings",
    "allocation",
    "audits",
    "insights",
    "estimates",
    "streams",
)
