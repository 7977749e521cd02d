"""Run one job over a tables folder and store its result as Parquet.

Usage: ``spark-submit -m broadsheet JOB TABLES_DIR OUTPUT_DIR`` (or
``python -m broadsheet ...`` with a local Spark), for example
``python -m broadsheet significant_topics /data/archive /data/out/significant``.
``python -m broadsheet --list`` prints the job names.
"""

from __future__ import annotations

import sys

from broadsheet.plans import corpus, mining, modeling, sources, text, topics

_MODULES = (corpus, topics, mining, text, modeling, sources)


def jobs() -> dict:
    """Every public job ``name(spark, tables_dir)`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(available)))
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    name, tables_dir, out = argv
    spark = SparkSession.builder.appName(f"broadsheet-{name}").getOrCreate()
    available[name](spark, tables_dir).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
