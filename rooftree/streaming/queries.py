"""Queries that run each streaming job on a replay of a data folder's archived feed until all input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.plans import incremental
from rooftree.sources.tables import read_histories, read_table
from rooftree.sources.warehouse import Warehouse
from rooftree.streaming import ingest, measures
