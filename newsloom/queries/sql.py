"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements.

The statements are simple reference implementations that tests use to verify each query's output. They are
not meant to scale. Most fragments are lists of common table expressions (CTEs).
"""

from __future__ import annotations

LABELLED_ARTICLES = "(SELECT * FROM articles WHERE category IS NOT NULL)"
LABELLED_LINES = "(SELECT * FROM parsed WHERE category IS NOT NULL)"
UNLABELLED_LINES = "(SELECT * FROM parsed WHERE category IS NULL)"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
TAB_FIELDS = "CASE WHEN rtrim(line, chr(9)) = '' THEN [] ELSE string_split(rtrim(line, chr(9)), chr(9)) END"

PARSED_ARTICLES = f"""
split_lines AS (SELECT *, {TAB_FIELDS} AS fields FROM article_lines),
inspected AS (
    SELECT *, CASE WHEN len(fields) NOT IN (3, 4) THEN 'field_count'
                   WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id' END AS reason
    FROM split_lines),
parsed AS (
    SELECT line_id, TRY_CAST(fields[1] AS BIGINT) AS article_id, fields[2] AS title, fields[3] AS text,
           fields[4] AS category
    FROM inspected WHERE reason IS NULL)"""

PARSED_PREDICTIONS = f"""
pair_fields AS (
    SELECT *, list_transform({TAB_FIELDS}, lambda field:
        CASE WHEN regexp_full_match(field, ' *{NUMBER_PATTERN} *') THEN TRY_CAST(field AS DOUBLE) END) AS numbers
    FROM prediction_lines),
pairs AS (
    SELECT line_id, file_name, numbers[1] AS label, numbers[2] AS prediction FROM pair_fields
    WHERE len(numbers) = 2 AND isfinite(numbers[1]) AND isfinite(numbers[2]))"""


def corpus(
    source: str,
    key: str = "article_id",
    name: str = "corpus",
    text: str = "title, text",
) -> str:
    """Build the CTEs ``<name>`` (``tokens`` per ``doc``) and ``<name>_tf`` (term frequencies per ``doc``)."""
    return f"""
{name} AS MATERIALIZED (
    SELECT {key} AS doc, *,
           [lower(word) FOR word IN regexp_extract_all(concat_ws(' ', {text}), '[A-Za-z0-9_]+')
            IF length(word) >= 2 AND NOT regexp_matches(word, '[0-9]')] AS tokens
    FROM {source}),
{name}_tf AS MATERIALIZED (
    SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(tokens) AS term FROM {name}) GROUP BY ALL)"""


def classes(source: str = "corpus") -> str:
    """Build the ``classes`` CTE, which indexes the categories in ``source`` by descending frequency."""
    return f"""
classes AS MATERIALIZED (
    SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS label, count(*) AS n_docs
    FROM {source} WHERE category IS NOT NULL GROUP BY category)"""


VOCABULARY = """
vocabulary AS MATERIALIZED (
    SELECT term, row_number() OVER (ORDER BY count(*), term) - 1 AS term_id, count(*) AS df,
           count(*) OVER () AS size, ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)) AS idf
    FROM corpus_tf GROUP BY term)"""

ARCHIVE = f"{corpus('articles')}, {VOCABULARY}"
TRAINING = f"{corpus(LABELLED_ARTICLES)}, {VOCABULARY}, {classes()}"
LINE_TRAINING = (
    f"{PARSED_ARTICLES}, {corpus(LABELLED_LINES, 'line_id')}, {VOCABULARY}, {classes()}"
)
FEED = corpus("incoming_articles", "row_number() OVER ()", "feed")

CATEGORY_TERMS = """
category_terms AS (
    SELECT category, term, sum(tf)::BIGINT AS term_count FROM corpus_tf JOIN corpus USING (doc) GROUP BY ALL)"""

TERM_VECTORS = """
examples AS MATERIALIZED (SELECT doc, label FROM corpus JOIN classes USING (category)),
entries AS (SELECT doc, term, tf AS x FROM corpus_tf)"""

SYNONYMS = """
directions AS (
    SELECT term, vector::DOUBLE[] AS v, sqrt(list_inner_product(v, v)) AS length FROM word_vectors
    WHERE length > 0),
nearest_words AS (
    SELECT a.term, b.term AS synonym, list_inner_product(a.v, b.v) / (a.length * b.length) AS cosine,
           cosine * a.length AS score
    FROM directions a JOIN directions b ON a.term <> b.term),
synonyms AS MATERIALIZED (
    SELECT * FROM nearest_words WHERE score > 1
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY cosine DESC, synonym) <= 1000)"""

WORD_BAGS = f"""{SYNONYMS},
formed AS MATERIALIZED (
    SELECT term AS seed_term, list_append(list(synonym), term) AS words,
           row_number() OVER (ORDER BY term) - 1 AS bag_id
    FROM synonyms WHERE synonym > term GROUP BY term HAVING count(*) >= 100 QUALIFY bag_id < 100),
bags AS (
    SELECT term, max(bag_id) AS bag_id, arg_max(seed_term, bag_id) AS seed_term
    FROM (SELECT unnest(words) AS term, bag_id, seed_term FROM formed) GROUP BY term)"""

ROC_CURVES = """
steps AS (
    SELECT model, class_no, row_number() OVER so_far AS point_no, score AS threshold,
           coalesce(sum(negatives) OVER so_far / nullif(sum(negatives) OVER whole, 0), 0) AS fpr,
           coalesce(sum(positives) OVER so_far / nullif(sum(positives) OVER whole, 0), 0) AS tpr
    FROM (SELECT model, class_no, score, count(*) FILTER (positive) AS positives,
                 count(*) FILTER (NOT positive) AS negatives FROM scores GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model, class_no), so_far AS (PARTITION BY model, class_no ORDER BY score DESC)),
curves AS (
    FROM steps
    UNION ALL SELECT DISTINCT model, class_no, 0, NULL, 0, 0 FROM steps
    UNION ALL SELECT model, class_no, count(*) + 1, NULL, 1, 1 FROM steps GROUP BY model, class_no)"""


def hash_bucket(n_buckets: int | str) -> str:
    """Return a SQL expression for the hash bucket of ``term``."""
    char_codes = "[ascii(letter)::BIGINT FOR letter IN string_split(term, '')]"
    unsigned_hash = f"list_reduce({char_codes}, lambda total, code: (total * 31 + code) % 4294967296)"
    return f"((({unsigned_hash} + 2147483648) % 4294967296 - 2147483648) % {n_buckets} + {n_buckets}) % {n_buckets}"


def clouds(
    stopword_ratio: float,
    n_words: int,
    group_col: str = "category",
    group_table: str = "corpus",
) -> str:
    """Build the CTEs ``informative`` (the filtered vocabulary) and ``clouds`` (the top terms per group)."""
    return f"""
informative AS (
    SELECT * FROM vocabulary
    WHERE term_id < size - floor(size * {stopword_ratio}) AND df < (SELECT count(*) FROM corpus)),
group_sizes AS (SELECT {group_col}, count(*) AS n_docs FROM {group_table} GROUP BY ALL),
group_terms AS MATERIALIZED (
    SELECT {group_col}, term, sum(tf)::BIGINT AS term_count FROM corpus_tf JOIN {group_table} USING (doc) GROUP BY ALL),
clouds AS (
    SELECT {group_col}, row_number() OVER (PARTITION BY {group_col} ORDER BY term_count DESC, term) AS term_rank,
           term, term_count, n_docs
    FROM group_terms SEMI JOIN informative USING (term) JOIN group_sizes USING ({group_col})
    QUALIFY term_rank <= {n_words})"""


def margins(name: str, docs: str, entries: str, weights: str = "weights") -> str:
    """Build the ``<name>`` CTE with the margin for each document in ``docs`` and each class."""
    return f"""
{name} AS MATERIALIZED (
    SELECT doc, class_no, coalesce(margin, 0) AS margin
    FROM (SELECT doc, classes.label AS class_no FROM {docs}, classes) LEFT JOIN (
        SELECT doc, class_no, sum(x * weight) AS margin FROM {entries} JOIN {weights} USING (term) GROUP BY ALL
    ) USING (doc, class_no))"""


def svm(n_iterations: int = 3) -> str:
    """Build CTEs that fit the SVM ``weights`` by gradient descent on ``examples`` and their ``entries``."""
    ctes = [
        "weights0 AS (SELECT term, 0::BIGINT AS class_no, 0::DOUBLE AS weight FROM entries WHERE false)"
    ]
    for t in range(1, n_iterations + 1):
        ctes.append(
            f"""{margins(f"margins{t}", "examples", "entries", f"weights{t - 1}")},
pull{t} AS (
    SELECT term, class_no, sum(y * x) AS pull
    FROM (SELECT *, if(label = class_no, 1, -1) AS y FROM margins{t} JOIN examples USING (doc))
    JOIN entries USING (doc) WHERE y * margin < 1 - 1e-9 GROUP BY ALL),
weights{t} AS MATERIALIZED (
    SELECT term, class_no, (1 - 0.01 / sqrt({t})) * coalesce(weight, 0)
                           + coalesce(pull, 0) / sqrt({t}) / (SELECT count(*) FROM examples) AS weight
    FROM weights{t - 1} FULL JOIN pull{t} USING (term, class_no))"""
        )
    return ", ".join([*ctes, f"weights AS (FROM weights{n_iterations})"])


def argmax_class(name: str, scores: str, score_col: str = "margin") -> str:
    """Build the ``<name>`` CTE with each document's top-scoring class, breaking ties by lowest class index."""
    return f"""
{name} AS (
    SELECT doc, arg_min(category, class_no) AS predicted_category, arg_min({score_col}, class_no) AS {score_col}
    FROM (FROM {scores} QUALIFY {score_col} >= max({score_col}) OVER (PARTITION BY doc) - 1e-9)
    JOIN classes ON label = class_no GROUP BY doc)"""


def nearest(
    name: str, assignments: str, docs: str = "examples", entries: str = "entries"
) -> str:
    """Build the ``<name>`` CTE, which assigns each document in ``docs`` to its nearest centroid.

    Centroids are the weighted means of the clusters in ``assignments``.
    """
    return f"""
{name}_sizes AS (SELECT cluster, sum(n_uses) AS size FROM {assignments} GROUP BY ALL),
{name}_means AS MATERIALIZED (
    SELECT cluster, term, sum(x * n_uses) / size AS mean
    FROM entries JOIN {assignments} USING (doc) JOIN {name}_sizes USING (cluster) GROUP BY cluster, term, size),
{name}_distances AS (
    SELECT doc, cluster, coalesce(xx, 0) - 2 * coalesce(xm, 0) + coalesce(mm, 0) AS expanded,
           if(expanded < 1e-14 * xx, 0, expanded) AS d
    FROM (SELECT doc, cluster FROM {docs}, {name}_sizes)
    LEFT JOIN (SELECT doc, sum(x * x) AS xx FROM {entries} GROUP BY ALL) USING (doc)
    LEFT JOIN (SELECT cluster, sum(mean * mean) AS mm FROM {name}_means GROUP BY ALL) USING (cluster)
    LEFT JOIN (
        SELECT doc, cluster, sum(x * mean) AS xm FROM {entries} JOIN {name}_means USING (term) GROUP BY ALL
    ) USING (doc, cluster)),
{name} AS MATERIALIZED (
    SELECT doc, min(cluster) AS cluster, arg_min(d, cluster) AS sq_distance, 1 AS n_uses
    FROM (FROM {name}_distances QUALIFY d <= min(d) OVER (PARTITION BY doc) * (1 + 1e-9)) GROUP BY doc)"""


def kmeans(n_iterations: int) -> str:
    """Build one ``step<t>`` CTE per k-means iteration over ``examples``, initialized from their labels."""
    initial_cte = "step0 AS (SELECT doc, label AS cluster, 1 AS n_uses FROM examples)"
    return ", ".join(
        [
            initial_cte,
            *(nearest(f"step{t}", f"step{t - 1}") for t in range(1, n_iterations + 1)),
        ]
    )


def naive_bayes(name: str, features: str, n_features: str) -> str:
    """Build the ``<name>`` CTE with the naive Bayes prediction for each ``feed`` row.

    ``features`` is a table that maps each ``term`` to a ``feature``.
    """
    return f"""
{name}_counts AS (
    SELECT category, feature, sum(term_count) AS n FROM category_terms JOIN {features} USING (term) GROUP BY ALL),
{name}_scores AS (
    SELECT doc, label AS class_no,
           ln((n_docs + 1) / (SELECT sum(n_docs + 1) FROM classes))
           + coalesce(sum(tf * ln((coalesce(n, 0) + 1) / (coalesce(total, 0) + {n_features}))), 0) AS score
    FROM (SELECT doc FROM feed) CROSS JOIN classes
    LEFT JOIN (SELECT category, sum(n) AS total FROM {name}_counts GROUP BY ALL) USING (category)
    LEFT JOIN (SELECT doc, feature, tf FROM feed_tf JOIN {features} USING (term)) USING (doc)
    LEFT JOIN {name}_counts USING (category, feature)
    GROUP BY doc, label, n_docs), {argmax_class(name, f"{name}_scores", "score")}"""


def classification_metrics(source: str = "predictions", group_by: str = "model") -> str:
    """Build CTEs for valid rows (``usable``), class metrics (``per_class``) and weighted metrics (``measures``)."""
    return f"""
usable AS (
    SELECT {group_by}, dense_rank() OVER (ORDER BY {group_by}) AS part, label + 0 AS label, prediction + 0 AS prediction
    FROM {source} WHERE isfinite(label) AND isfinite(prediction)),
per_class AS (
    SELECT {group_by}, label, support, tp, coalesce(n_predicted, 0) - tp AS fp,
           coalesce(tp / n_predicted, 0) AS "precision", tp / support AS recall,
           if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
           fp / nullif(sum(support) OVER (PARTITION BY part) - support, 0) AS fpr
    FROM (SELECT part, {group_by}, label, count(*) AS support, count(*) FILTER (label = prediction) AS tp
          FROM usable GROUP BY ALL)
    LEFT JOIN (SELECT part, prediction AS label, count(*) AS n_predicted FROM usable GROUP BY ALL)
    USING (part, label)),
measures AS (
    SELECT {group_by}, sum(support)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
           sum(fpr * support) / n_rows AS weighted_fpr, sum(f1 * support) / n_rows AS weighted_f1,
           sum("precision" * support) / n_rows AS weighted_precision,
           sum(recall * support) / n_rows AS weighted_recall
    FROM per_class GROUP BY {group_by})"""


def uniform_draw(key: str, salt: str) -> str:
    """Return a SQL expression that hashes ``key`` to a uniform value in [0, 1), using ``salt`` and seed 1."""
    return f"('0x' || left(md5('{salt}:1:' || {key}), 8))::BIGINT / 4294967296"


def sample_count(key: str, mean: float) -> str:
    """Return a SQL expression for a row's Poisson count in a sample with replacement. Assumes a small ``mean``."""
    poisson_cdf = f"sum(exp(-{mean}) * pow({mean}, k) / gamma(k + 1)) OVER (ORDER BY k)"
    return f"(SELECT count(*) FROM (SELECT {poisson_cdf} AS p FROM range(12) r(k)) WHERE p <= {uniform_draw(key, 'sample')})"
