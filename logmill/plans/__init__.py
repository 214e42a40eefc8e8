"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, runs its whole plan (writes included) and returns the result as a
DataFrame.  Jobs that write put their files in a fresh folder under the
shared ``spark.checkpoint.dir`` root."""


def _takes_folder(fn) -> bool:
    import inspect
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "folder"]
