"""A model registry with one directory per version and a history of when each version was deployed."""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.trees import list_model_versions
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import Output
