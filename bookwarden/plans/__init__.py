"""Batch jobs for a life insurer's book of business, with one package per functional area.

Each module contains DataFrame transformations and *jobs*: functions that take ``(spark, source)``, read a source
directory and return a result. Jobs that write tables take the warehouse directory as ``target``.
"""
