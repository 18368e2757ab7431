"""Customer tables, proxy risk labels and splits.

No customer carries a default label, so risk labels are derived by
clustering behaviour: the binary label flags the least engaged of three
RFM clusters (``is_high_risk``); the risk levels come from clustering spend and
frequency with k chosen by silhouette, with clusters named by fraud rate
(``risk_level``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cluster, features, preprocess, split
from txrisk.operators.materialize import materialize
from txrisk.operators.roles import categorical_columns
from txrisk.operators.silhouette import silhouettes
from txrisk.operators.transactions import clean_transactions as clean_rows
from txrisk.plans import customers as customers_sql
from txrisk.plans.customers import behaviour_features, clean_transactions
from txrisk.session import ensure_utc, work_path
from txrisk.sources import tables
from txrisk.sources.csv_io import read_headed_csv, write_csv
from txrisk.sources.tables import TRANSACTIONS_SCHEMA

# The customer's categorical attributes: text columns other than key and date.
CODED_COLUMNS = categorical_columns(TRANSACTIONS_SCHEMA, "customer_id", "transaction_start_time")
CODE_COLUMNS = [f"{c}_code" for c in CODED_COLUMNS]
MATRIX_COLUMNS = features.SCORING_FEATURES + CODE_COLUMNS
RFM_POINT = ["recency", "frequency", "monetary"]
PROXY_POINT = ["log_monetary", "frequency", "log_avg_transaction_amount"]
K_CHOICES = [3, 4, 5]
SEED = 42


def _narrow(clean: DataFrame) -> DataFrame:
    """The columns that customer features need, written once."""
    return materialize(clean.select(
        "customer_id", "transaction_id", "amount", "event_time", "ingested_at", *CODED_COLUMNS))


def customer_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the nine unscaled behaviour numbers (RFM and modal time)
    plus the string codes of the customer's first row."""
    return raw_features_of(clean_transactions(spark, data_dir))


def raw_features_of(clean: DataFrame) -> DataFrame:
    """The unscaled features and codes of the customers of clean transactions."""
    clean = _narrow(clean)
    rfm = features.customer_rfm(clean)
    modal = features.customer_modal_time(clean)
    # Written once, as coding reads the texts twice; only the columns that it needs are shuffled.
    first = materialize(features.customer_first_row(
        clean.select("customer_id", "ingested_at", "transaction_id", *CODED_COLUMNS)).select("customer_id", *CODED_COLUMNS))
    codes = preprocess.string_codes(first, "customer_id", CODED_COLUMNS)
    return rfm.join(modal, "customer_id").join(codes, "customer_id")


def uncoded_customers(clean: DataFrame) -> DataFrame:
    """Per customer: the nine behaviour numbers and the categories of the first row as text."""
    clean = _narrow(clean)
    first = features.customer_first_row(clean).select("customer_id", *CODED_COLUMNS)
    return features.customer_rfm(clean).join(features.customer_modal_time(clean), "customer_id").join(first, "customer_id")


def customer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine behaviour features and five categorical codes per customer,
    median-imputed and standardized (population sd); customer_id untouched."""
    return feature_matrix_of(materialize(customer_raw_features(spark, data_dir)))


def feature_matrix_of(raw_features: DataFrame, columns: list[str] = MATRIX_COLUMNS) -> DataFrame:
    """Median imputation and population standardization of the raw customer features."""
    raw = raw_features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in columns])
    imputed = preprocess.MedianImputer(inputCols=columns, outputCols=columns).fit(raw).transform(raw)
    scaled = preprocess.PopulationScaler(inputCols=columns, outputCols=columns) \
        .fit(imputed).transform(imputed)
    return scaled.select("customer_id", *columns)


def kmeans_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of customers on z-scored recency, frequency, monetary."""
    matrix = materialize(customer_feature_matrix(spark, data_dir))
    clustered, _ = cluster.kmeans_fixed_point(matrix, "customer_id", RFM_POINT, 3, SEED)
    return clustered.select("customer_id", "cluster")


def labelled_customers(spark: SparkSession, data_dir: str, raw_features: DataFrame | None = None) -> DataFrame:
    """customer_feature_matrix plus is_high_risk (the least engaged cluster).

    ``raw_features`` (from ``customer_raw_features``) can be passed in when
    the caller already built it."""
    if raw_features is None:
        raw_features = materialize(customer_raw_features(spark, data_dir))
    return with_risk_label(materialize(feature_matrix_of(raw_features)))


def with_risk_label(matrix: DataFrame) -> DataFrame:
    """A written feature matrix plus is_high_risk."""
    clustered, _ = cluster.kmeans_fixed_point(matrix, "customer_id", RFM_POINT, 3, SEED)
    flagged = cluster.high_risk_flag(clustered, ["frequency", "monetary"])
    return matrix.join(flagged.select("customer_id", "is_high_risk"), "customer_id")


def label_rows(rows: DataFrame, key: str, amount: str, date: str) -> DataFrame:
    """Labelled customers from any table of typed rows, each counted once.

    ``key`` names the customer, ``amount`` the money and ``date`` the time of a
    row; all other text columns are categories, coded from the customer's
    first row: the smallest by all columns from left to right, null last.  Returns
    the key as it is, the nine behaviour features, a ``<category>_code`` each and is_high_risk.
    """
    texts = categorical_columns(rows.schema, key, date, [amount])
    col = lambda name: F.col(f"`{name}`")
    place = F.struct(*[x for i, c in enumerate(rows.columns) for x in (
        col(c).isNull().alias(f"n{i}"), col(c).alias(f"v{i}"))])
    # Names of the table must not meet those of the features.
    plain = materialize(rows.select(
        col(key).alias("customer_id"), col(amount).try_cast("double").alias("amount"),
        col(date).try_cast("timestamp").alias("event_time"), place.alias("place"),
        *[col(c).alias(f"text{i}") for i, c in enumerate(texts)]))
    raw = features.customer_rfm(plain).join(features.customer_modal_time(plain), "customer_id")
    codes = [f"text{i}_code" for i in range(len(texts))]
    if texts:
        first = features.customer_first_row(plain, order=("place",))
        raw = raw.join(preprocess.string_codes(first, "customer_id", [f"text{i}" for i in range(len(texts))]), "customer_id")
    labelled = with_risk_label(materialize(feature_matrix_of(materialize(raw), features.SCORING_FEATURES + codes)))
    return labelled.select(F.col("customer_id").alias(key), *features.SCORING_FEATURES,
                           *[F.col(code).alias(f"{c}_code") for c, code in zip(texts, codes)], "is_high_risk")


def label_customers_csv(spark: SparkSession, path: str, key: str, amount: str, date: str, output: str,
                        multi_line: bool = True) -> DataFrame:
    """Labelled customers from the headed CSV files at ``path``, also written as headed CSV to ``output``.

    Column types come from the text.  With ``multi_line`` quoted fields may hold line
    breaks, and one task reads each file; without, Spark splits large files.
    """
    ensure_utc(spark)
    rows = read_headed_csv(spark, path, null_tokens=("",), multi_line=multi_line)
    labelled = materialize(label_rows(rows, key, amount, date))
    write_csv(labelled, output)
    return labelled


def customer_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customer table (binary label), also written as headed CSV."""
    labelled = materialize(labelled_customers(spark, data_dir))
    labelled.write.mode("overwrite").option("header", True).csv(work_path(spark, data_dir, "customer_risk_labels_csv"))
    return labelled


def _proxy_points(behaviour: DataFrame) -> DataFrame:
    return cluster.zscore_columns(behaviour.select("customer_id", *PROXY_POINT), PROXY_POINT, fill_null=0.0)


def proxy_clusterings(spark: SparkSession, data_dir: str):
    """Behaviour table, the k-means labelings for k = 3, 4, 5 and their silhouettes."""
    behaviour = materialize(behaviour_features(spark, data_dir))
    points = materialize(_proxy_points(behaviour))
    # The three fits are independent: run them side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(K_CHOICES)) as pool:
        fits = list(pool.map(lambda k: cluster.kmeans_fixed_point(points, "customer_id", PROXY_POINT, k, SEED)[0],
                             K_CHOICES))
    labeled = points
    for k, clustered in zip(K_CHOICES, fits):
        labeled = labeled.join(clustered.select("customer_id", F.col("cluster").alias(f"k{k}")), "customer_id")
    labeled = materialize(labeled)
    scores = silhouettes(labeled, "customer_id", PROXY_POINT, [f"k{k}" for k in K_CHOICES])
    scores = scores.select(F.substring("labeling", 2, 3).cast("int").alias("k"), "silhouette")
    return behaviour, labeled, materialize(scores)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the k-means clustering for k = 3, 4, 5 and the chosen k."""
    _, _, scores = proxy_clusterings(spark, data_dir)
    best = scores.select(F.min_by("k", F.struct(-F.col("silhouette"), F.col("k")))).scalar()
    return scores.select(F.col("k").cast("int"), "silhouette", (F.col("k") == best).alias("chosen"))


def proxy_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour table plus risk_cluster (k chosen by silhouette) and risk_level
    (clusters ranked by fraud rate); also written to the shared folder."""
    behaviour, labeled, scores = proxy_clusterings(spark, data_dir)
    best = scores.select(F.min_by("k", F.struct(-F.col("silhouette"), F.col("k")))).first()[0]
    chosen = labeled.select("customer_id", F.col(f"k{best}").cast("int").alias("cluster"))
    named = cluster.risk_levels(chosen.join(behaviour.select("customer_id", "fraud_result"), "customer_id"))
    out = behaviour.join(named.select("customer_id", F.col("cluster").alias("risk_cluster"), "risk_level"),
                         "customer_id")
    out = materialize(out)
    out.write.mode("overwrite").parquet(work_path(spark, data_dir, "proxy_risk_levels"))
    return out


def silhouette_fraud_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of customers grouped by fraud flag on the proxy points."""
    behaviour = materialize(behaviour_features(spark, data_dir))
    points = _proxy_points(behaviour).join(behaviour.select("customer_id", "fraud_result"), "customer_id")
    s = silhouettes(points, "customer_id", PROXY_POINT, ["fraud_result"])
    return s.select("silhouette", F.col("points").alias("customers"), "groups")


def proxy_label_backtest(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """What customers did in the last ``days``, by the risk label that they had before.

    Labels come only from rows delivered up to the cutoff, in the versions known
    then.  The transactions after it are judged in their current versions.
    Per label: its customers, those who returned, those with later fraud, and
    both as shares.  A label that predicts risk sets these shares apart.
    """
    ensure_utc(spark)
    rows = tables.transactions(spark, data_dir)
    cutoff = rows.select(F.max("ingested_at") - F.make_dt_interval(F.lit(days))).scalar()
    known = clean_rows(rows.filter(F.col("ingested_at") <= cutoff))
    labelled = with_risk_label(materialize(feature_matrix_of(materialize(raw_features_of(known)))))
    later = clean_rows(rows).filter(F.col("event_time") > cutoff).groupBy("customer_id").agg(
        F.max((F.col("fraud_result") == 1).cast("int")).alias("fraud"))
    counts = labelled.join(later, "customer_id", "left").groupBy("is_high_risk").agg(
        F.count("*").alias("customers"), F.count("fraud").alias("returned"), F.count_if(F.col("fraud") == 1).alias("fraudulent"))
    return counts.withColumns({"return_rate": F.col("returned") / F.col("customers"),
                               "fraud_rate": F.col("fraudulent") / F.col("customers")})


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean behaviour and fraud rate of each proxy risk cluster."""
    levels = proxy_risk_levels(spark, data_dir)
    return levels.groupBy("risk_cluster").agg(
        F.first("risk_level").alias("risk_level"), F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("log_monetary").alias("mean_log_monetary"), F.avg("frequency").alias("mean_frequency"),
        F.avg("log_avg_transaction_amount").alias("mean_log_avg_transaction_amount"),
        F.avg("fraud_result").alias("fraud_rate"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per class of is_high_risk and of risk_level."""
    binary = labelled_customers(spark, data_dir).select(
        F.lit("is_high_risk").alias("label"), F.col("is_high_risk").cast("string").alias("class"))
    levels = proxy_risk_levels(spark, data_dir).select(F.lit("risk_level").alias("label"),
                                                       F.col("risk_level").alias("class"))
    counts = binary.unionByName(levels).groupBy("label", "class").agg(F.count(F.lit(1)).alias("customers"))
    totals = counts.groupBy("label").agg(F.sum("customers").alias("_all"))
    return counts.join(totals, "label").select(
        "label", "class", F.col("customers").cast("bigint"), (F.col("customers") / F.col("_all")).alias("share"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the behaviour table's customers, exact test size."""
    customers = behaviour_features(spark, data_dir).select("customer_id")
    return split.random_split(customers, "customer_id", SEED, 0.2)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping each fraud class's share, exact per-class sizes."""
    customers = behaviour_features(spark, data_dir).select("customer_id", F.col("fraud_result").alias("class"))
    return split.stratified_split(customers, "customer_id", "class", SEED, 0.2).select("customer_id", "class", "split")


CUSTOMER_FEATURE_MATRIX_SQL = (
    "WITH rfm AS (" + customers_sql.CUSTOMER_RFM_SQL + "), modal AS (" + customers_sql.CUSTOMER_MODAL_TIME_SQL
    + "), first AS (" + customers_sql.CUSTOMER_FIRST_ROW_SQL + "), "
    + ", ".join(f"""c_{c} AS (SELECT customer_id, CAST(dense_rank() OVER (ORDER BY t COLLATE "C") - 1 AS DOUBLE)
                 AS {c}_code FROM (SELECT customer_id, coalesce(CAST({c} AS VARCHAR), 'nan') AS t FROM first))"""
                for c in CODED_COLUMNS)
    + """, raw AS (SELECT rfm.customer_id, """
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features.SCORING_FEATURES) + ", "
    + ", ".join(f"{c}_code" for c in CODED_COLUMNS)
    + " FROM rfm JOIN modal USING (customer_id) "
    + " ".join(f"JOIN c_{c} USING (customer_id)" for c in CODED_COLUMNS)
    + "), imp AS (SELECT customer_id, "
    + ", ".join(f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM raw)) AS {c}" for c in MATRIX_COLUMNS)
    + " FROM raw) SELECT customer_id, "
    + ", ".join(f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / "
                f"stddev_pop({c}) OVER () END AS {c}" for c in MATRIX_COLUMNS)
    + " FROM imp")
