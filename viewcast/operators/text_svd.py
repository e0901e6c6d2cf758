"""Truncated singular value decomposition of a TF-IDF term matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from viewcast.session import ship_package


def word_terms(text: str | Column) -> Column:
    """The words of a text in lower case and its pairs of neighbouring words; null gives none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


@dataclass
class TermSvd:
    """``weights`` has a row for each known term: its inverse document frequency times its right singular vectors."""

    terms: dict[str, int]
    weights: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, terms: str, vocabulary: int, dimensions: int) -> TermSvd:
        """Decompose the TF-IDF matrix of the array column ``terms``, without centring it.

        Spark sums up the products of the matrix; what comes back is limited by ``vocabulary`` x ``dimensions``.
        With fewer independent directions than ``dimensions`` the rest are zero.
        """
        stages = [
            CountVectorizer(inputCol=terms, outputCol="_tf", vocabSize=vocabulary),
            IDF(inputCol="_tf", outputCol="_tfidf"),
        ]
        model = Pipeline(stages=stages).fit(rows)
        matrix = MLUtils.convertVectorColumnsFromML(model.transform(rows).select("_tfidf"), "_tfidf")
        names, idf = model.stages[0].vocabulary, model.stages[1].idf.toArray()
        found = RowMatrix(matrix).computeSVD(min(dimensions, len(names)))
        weights = np.zeros((len(names), dimensions))
        right = found.V.toArray()
        weights[:, : right.shape[1]] = right * idf[:, None]
        return cls({t: i for i, t in enumerate(names)}, weights, found.s.toArray())

    def project(self, rows: DataFrame, terms: str) -> Column:
        """The text's coordinates (array of double) in the space of the decomposition; unknown terms add nothing."""
        ship_package(rows.sparkSession)
        known, weights = self.terms, self.weights

        @pandas_udf("array<double>")
        def coordinates(texts: pd.Series) -> pd.Series:
            return pd.Series([weights[[known[t] for t in text if t in known]].sum(0) for text in texts])

        return coordinates(F.col(terms))
