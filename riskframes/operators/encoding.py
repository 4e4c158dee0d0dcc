"""Target (mean) encoding of categorical columns as an MLlib pipeline stage."""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, count, lit

from riskframes.operators.joins import lookup_join
from riskframes.sources.storage import materialize


class MeanEncoder(Transformer, MLReadable, MLWritable):
    """Add the smoothed mean label of each row's categories. Unseen categories fall back to the `overall` mean.

    MLlib's `TargetEncoder` produces the same values, but scans a list of all categories for every row.
    This encoder instead joins one lookup table from `means` per categorical column.
    """

    def __init__(self, means: Mapping[str, DataFrame], overall: float):
        super().__init__()
        self.means, self.overall = means, overall

    @classmethod
    def learn(
        cls,
        training: DataFrame,
        label: str,
        output_columns: Mapping[str, str],
        smoothing: float,
    ) -> "MeanEncoder":
        """Fit one encoding per categorical column. A category with `smoothing` rows shrinks halfway to the overall mean."""
        (overall,) = training.agg(avg(label)).first()
        weight = count(label) / (count(label) + smoothing)
        smoothed_mean = weight * avg(label) + (1 - weight) * overall
        means = {
            column: materialize(
                training.groupBy(column).agg(smoothed_mean.alias(output_column))
            )
            for column, output_column in output_columns.items()
        }
        return cls(means, overall)

    @classmethod
    def read(cls) -> MLReader:
        return _MeanEncoderReader()

    def write(self) -> MLWriter:
        return _MeanEncoderWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column, means in self.means.items():
            output_column = means.columns[-1]
            dataset = lookup_join(dataset, means, column, "left").withColumn(
                output_column, coalesce(output_column, lit(self.overall))
            )
        return dataset


class _MeanEncoderWriter(MLWriter):
    def __init__(self, encoder: MeanEncoder):
        super().__init__()
        self.encoder = encoder

    def saveImpl(self, path: str) -> None:
        metadata = {
            "columns": list(self.encoder.means),
            "overall": self.encoder.overall,
        }
        DefaultParamsWriter.saveMetadata(
            self.encoder, path, self.sparkSession, extraMetadata=metadata
        )
        for column, means in self.encoder.means.items():
            means.write.parquet(f"{path}/means/{column}")


class _MeanEncoderReader(MLReader):
    def load(self, path: str) -> MeanEncoder:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        means = {
            column: self.sparkSession.read.parquet(f"{path}/means/{column}")
            for column in metadata["columns"]
        }
        return MeanEncoder(means, metadata["overall"])
