"""Feature extraction, topic modelling and classification queries on article text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, lit, log

from shelfwise.ml import topics
from shelfwise.ml.bayes import NaiveBayes
from shelfwise.ml.embeddings import article_vectors, learn_word_vectors
from shelfwise.ml.preprocessing import index_by_frequency
from shelfwise.ml.similarity import similar_pairs
from shelfwise.ml.training import (
    ParamGrid,
    empty_if_untrainable,
    materialize_training_data,
    is_training_row,
    split_by_hash,
    with_label_metadata,
)
from shelfwise.operators.skew import salted_join
from shelfwise.search.queries import index_articles, read_analyzer
from shelfwise.session import repartition_to_cores
from shelfwise.sources.tables import read_table
from shelfwise.workspace import materialize, publishing, store


def _article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = repartition_to_cores(
        read_table(spark, data_dir, "articles").select("doc_id", "text")
    )
    return read_analyzer(spark, data_dir).analyze(articles)


def tf_idf_weights(
    spark: SparkSession, data_dir: str, output: str | None = None, min_articles: int = 2
) -> DataFrame:
    """Compute per-article TF-IDF weights for terms in at least `min_articles` articles, and save the vocabulary."""
    index = index_articles(spark, data_dir)
    frequent_terms = index.vocabulary().filter(col("doc_freq") >= min_articles)
    with publishing(spark, output, "vocabulary") as folder:
        vocabulary = store(
            index_by_frequency(frequent_terms, "term", "total_freq", "term_index"),
            folder,
            "vocabulary",
        )
    tf_idf = col("tf") * log(
        (index.statistics().n_articles + 1) / (col("doc_freq") + 1)
    )
    return salted_join(index.postings, vocabulary, ["term"]).select(
        "doc_id", "term", "term_index", "tf", tf_idf.alias("weight")
    )


def similar_article_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = 0.6
) -> DataFrame:
    """Find article pairs whose term sets are within a Jaccard distance of `max_distance`."""
    pairs = similar_pairs(
        _article_terms(spark, data_dir).toDF("id", "members"), max_distance
    )
    return pairs.toDF("doc_a", "doc_b", "distance")


def word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save word embeddings for frequent terms; terms used in similar contexts get similar vectors."""
    documents = materialize(_article_terms(spark, data_dir).select("terms"), "terms")
    with publishing(spark, output, "word-vectors") as folder:
        return store(learn_word_vectors(documents), folder, "vectors")


def article_mean_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the word vectors of each article's terms, excluding articles with no frequent terms."""
    return article_vectors(
        index_articles(spark, data_dir).postings, word_vectors(spark, data_dir, output)
    )


@empty_if_untrainable("doc_id bigint, topic int, share double, top_terms array<string>")
def article_topics(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Fit a topic model and return each article's topic distribution with the top three terms per topic."""
    articles = repartition_to_cores(
        read_table(spark, data_dir, "articles").select("doc_id", "text")
    )
    corpus = topics.BlockedCorpus.of(
        read_analyzer(spark, data_dir).count_terms(articles)
    )
    with publishing(spark, output, "topics") as folder:
        model = store(topics.fit_topics(corpus, k), folder, "model")
        topic_terms = store(topics.describe_topics(model, 3), folder, "topics")
    # The top-terms table has one row per topic, so it is small enough to broadcast.
    doc_topics = topics.topic_shares(corpus, model, k).join(
        broadcast(topic_terms), "topic"
    )
    return doc_topics.select("doc_id", "topic", "share", "top_terms")


def article_category_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict categories for articles outside the training set with naive Bayes, and save the test accuracy."""
    articles = repartition_to_cores(
        read_table(spark, data_dir, "articles").select("doc_id", "category", "text")
    )
    term_counts = materialize(
        read_analyzer(spark, data_dir).count_terms(articles), "term-counts"
    )
    has_label = col("category").isNotNull()
    is_train = has_label & is_training_row("doc_id", 6)
    with publishing(spark, output, "naive-bayes") as folder:
        model = NaiveBayes.fit(term_counts.filter(is_train), f"{folder}/model")
        predictions = store(
            model.classify(term_counts.filter(~is_train)), folder, "predictions"
        )
        accuracy = avg((col("prediction") == col("category")).cast("int")).alias(
            "accuracy"
        )
        store(
            predictions.filter(has_label).agg(count("*").alias("n"), accuracy),
            folder,
            "accuracy",
        )
    return predictions


@empty_if_untrainable(
    "doc_id bigint, featured int, probability double, prediction int, slots int, penalty double"
)
def text_classifier_cross_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each article outside the training set is featured.

    Cross-validation selects the best of six HashingTF and logistic regression configurations.
    Preprocessing and model are saved as one pipeline, which is reloaded to make the predictions.
    """
    articles = read_table(spark, data_dir, "articles").fillna("", ["text"])
    is_train = col("featured").isin(0, 1).eqNullSafe(True) & is_training_row("doc_id")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words")
    hashing_tf = HashingTF(inputCol="words", outputCol="features")
    lr = LogisticRegression(labelCol="featured", maxIter=20)
    grid = ParamGrid(
        {hashing_tf.numFeatures: [10, 100, 1000], lr.regParam: [0.1, 0.01]}
    )

    train = tokenizer.transform(articles.filter(is_train)).select(
        "doc_id", "words", "featured"
    )
    train = materialize_training_data(with_label_metadata(train, "featured", 2))
    pipeline = Pipeline(stages=[hashing_tf, lr])
    folds = split_by_hash(train, "doc_id", 0.5)
    best_params, aucs = grid.search(
        pipeline,
        BinaryClassificationEvaluator(labelCol="featured"),
        [folds, folds[::-1]],
    )

    with publishing(spark, output, "text-classifier") as folder:
        scores = grid.report(
            spark, aucs, "slots int, penalty double, mean_roc_area double"
        )
        store(scores, folder, "settings")
        PipelineModel([tokenizer, *pipeline.fit(train, best_params).stages]).save(
            f"{folder}/model"
        )
    model = PipelineModel.load(f"{folder}/model")
    probability = vector_to_array(col("probability"))[1]
    return model.transform(articles.filter(~is_train)).select(
        "doc_id",
        "featured",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
        lit(model.stages[1].getNumFeatures()).alias("slots"),
        lit(model.stages[2].getRegParam()).alias("penalty"),
    )
