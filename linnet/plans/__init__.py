"""Named jobs.  Each takes ``(spark, data_dir)`` (the folder holding the raw tables)
and returns a DataFrame; jobs that write files take an optional output folder and
otherwise write under a fresh folder below the session's checkpoint folder."""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL that states what some jobs return, keyed by job name.

    Each statement reads the raw tables as views named after them and is used by the
    tests as an independent check of the Spark job of the same name.
    """
    folder = resources.files(__name__)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
