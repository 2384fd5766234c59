"""cdcweave: flatten change-data-capture feeds of packed banking records on Spark.

A change event carries a whole record packed as XML text or as a delimited
binary blob.  From a declarative list of field specs the library decodes the
payload, explodes multi-values and sub-values into aligned rows, transforms
and types each field, dates every change from a close-of-business calendar and
keeps the latest row per warehouse key.  Every step is a ``DataFrame ->
DataFrame`` function built from Spark's own expressions, so the same code runs
in batch jobs and in Structured Streaming micro-batches.
"""

from cdcweave.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
