"""Multinomial naive Bayes on term counts. The model is a pair of tables, so the vocabulary can be any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    flatten,
    greatest,
    inline,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfwise.operators.skew import salted_join
from shelfwise.workspace import store


@dataclass(frozen=True)
class NaiveBayes:
    """Laplace-smoothed model: `terms` (term, category, occurrences), `categories` (category, log_prior, log_total)."""

    terms: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, model_dir: str) -> NaiveBayes:
        """Fit on (category, doc_length, term_counts) rows and save the model to `model_dir`."""
        grouped = documents.select("category", inline("term_counts")).groupBy(
            "term", "category"
        )
        terms = store(grouped.agg(F.sum("tf").alias("occurrences")), model_dir, "terms")
        vocab_size = terms.agg(count_distinct("term")).scalar()
        category_stats = documents.groupBy("category").agg(
            (count("*") + 1).alias("weight"), F.sum("doc_length").alias("total")
        )
        categories = category_stats.select(
            "category",
            log(col("weight") / category_stats.agg(F.sum("weight")).scalar()).alias(
                "log_prior"
            ),
            log(greatest(col("total") + vocab_size, lit(1))).alias("log_total"),
        )
        return cls(terms, store(categories, model_dir, "categories"))

    def classify(self, documents: DataFrame) -> DataFrame:
        """Classify (doc_id, ...) rows, replacing `doc_length` and `term_counts` with `prediction` and `log_score`.

        Out-of-vocabulary terms are ignored, and ties go to the category that sorts first by name.
        """
        log_counts = collect_list(
            struct("category", log1p("occurrences").alias("log_count"))
        )
        matched_terms = salted_join(
            documents.select("doc_id", inline("term_counts")),
            self.terms.groupBy("term").agg(log_counts.alias("evidence")),
            ["term"],
        ).select("doc_id", "tf", posexplode("evidence"))
        # A term has one row per category it occurs in; only the first adds to known_length, to avoid double counting.
        per_category = matched_terms.groupBy("doc_id", "col.category").agg(
            F.sum(col("tf") * col("col.log_count")).alias("support"),
            F.sum(when(col("pos") == 0, col("tf"))).alias("known_length"),
        )
        with_priors = salted_join(
            per_category, self.categories, ["category"], spread_by=["doc_id"]
        )
        per_document = with_priors.groupBy("doc_id").agg(
            collect_list(struct("category", "log_prior", "log_total", "support")).alias(
                "supported"
            ),
            F.sum("known_length").alias("known_length"),
        )

        def score_category(model: Column) -> Column:
            score = (
                model["log_prior"]
                + model["support"]
                - zeroifnull("known_length") * model["log_total"]
            )
            return struct(
                F.round(-score, 9).alias("order"),
                model["category"].alias("prediction"),
                score.alias("log_score"),
            )

        passthrough_cols = [
            name
            for name in documents.columns
            if name not in ("doc_length", "term_counts")
        ]
        return (
            documents.select(*passthrough_cols)
            .join(per_document, "doc_id", "left")
            .withColumn(
                "models",
                concat(self._best_without_support(), coalesce("supported", array())),
            )
            .withColumn("best", array_min(transform("models", score_category)))
            .select(*passthrough_cols, "best.prediction", "best.log_score")
        )

    def _best_without_support(self) -> Column:
        """Return the categories that could score highest with no matching terms: at most two per distinct prior.

        n training documents yield fewer than sqrt(2n) distinct priors, regardless of the number of categories.
        """
        model = struct("category", "log_prior", "log_total", lit(0.0).alias("support"))
        candidates = array(
            min_by(model, struct("log_total", "category")), min_by(model, "category")
        )
        per_prior = self.categories.groupBy("log_prior").agg(
            array_distinct(candidates).alias("models")
        )
        return per_prior.agg(flatten(collect_list("models"))).scalar()
