"""Read the Parquet datasets in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.datasets import dataset_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a dataset and validate that its ``REQUIRED_COLUMNS`` are present."""
    df = spark.read.parquet(dataset_path(data_dir, name))
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"{name} lacks the columns {missing}")
    return df
