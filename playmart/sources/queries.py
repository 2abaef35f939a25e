"""Raw file processing, exposed as named queries over a folder of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.datasets import read_dataset
from playmart.storage.warehouse import Warehouse
