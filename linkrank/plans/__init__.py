"""Jobs: operators chained into the runs a data team schedules.

Each job module exposes functions of ``(spark, tables_dir)`` that read the
named Parquet tables from ``tables_dir``, run one job and return its result
as a DataFrame; files the job writes go to a fresh folder under the
session's checkpoint root.
"""
