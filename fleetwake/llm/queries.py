"""Predefined corpus reports over a directory with the documents, pages, labels, benchmark and conversations tables.

Where a report, or its exactly computed columns, can be expressed in SQL, a DuckDB reference query follows it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    nvl2,
    percentile_approx,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from fleetwake.functions.values import floor_div, holds
from fleetwake.llm.batches import limit_arrow_batch_size
from fleetwake.llm.checksums import EMPTY_SHA256, sha256_by_key
from fleetwake.llm.conversations import TurnFields
from fleetwake.llm.decontamination import find_leaks, flag_contaminated
from fleetwake.llm.digest_index import DigestIndex
from fleetwake.llm.documents import fold
from fleetwake.llm.jaccard import similarity_classes
from fleetwake.llm.licenses import (
    phrase_rule,
    scan_licenses,
    sorted_labels,
    load_default_rules,
)
from fleetwake.llm.lines import LineIndex
from fleetwake.llm.mixing import MixPlan, round_robin_weights, plan_mix
from fleetwake.llm.ppm import score_documents, train_language_model
from fleetwake.llm.prefix_trie import build_prefix_trie
from fleetwake.llm.repair import repair_conversations
from fleetwake.llm.token_files import read_token_files, write_token_files
from fleetwake.llm.tokenizing import tokenize
from fleetwake.llm.toxicity import score_toxicity, train_classifier
from fleetwake.llm.urls import (
    ALLOW,
    BLOCK,
    apply_rules,
    classify_urls,
    label_by_content,
    train_url_model,
    sample_training_pages,
)
from fleetwake.llm.warc_reading import (
    find_packages,
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)
from fleetwake.llm.warc_writing import write_packages
from fleetwake.operators.joins import join_group_aggregates
from fleetwake.sources.tables import read_table
from fleetwake.workspace import materialize, resolve_output_folder

TOXIC_FROM = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWER.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a PPM model and a unigram baseline, both trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


WORD_COUNT_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest({_WORDS} || ['']) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as ZIP-packaged WARC files, then read each record back by byte range and summarize it."""
    folder = resolve_output_folder(spark, out_dir)
    write_packages(read_table(spark, data_dir, "pages"), folder)
    records = read_records(read_index(list_members(find_packages(spark, folder))))
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    summary = records.select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        payload_bytes,
    )
    return resolve_revisits(
        materialize(summary, "records"), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


WEB_ARCHIVE_RECORDS_SQL = """
    WITH own AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
    firsts AS (SELECT *, nullif(min(page_id) OVER (PARTITION BY html), page_id) AS original FROM own)
    SELECT page_id, strlen(html) AS payload_bytes, base32(unhex(sha1(html))) AS payload_digest,
           if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
    FROM firsts"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, which is the one with the largest id.

    The index is built from the newer half of the ids, and the older half is then deduplicated against it.
    """
    docs = read_table(spark, data_dir, "documents")
    n_docs, median_id = docs.agg(count("*"), percentile_approx("doc_id", 0.5)).first()
    buckets = max(spark.sparkContext.defaultParallelism, n_docs // 20_000_000)
    index = DigestIndex(spark, resolve_output_folder(spark, index_dir), buckets)
    is_newer = holds(col("doc_id") > median_id)
    results = materialize(
        index.add(docs.filter(is_newer)).union(index.add(docs.filter(~is_newer))),
        "verdicts",
    )
    group_sizes = results.groupBy("digest").agg(count("*").alias("group_size"))
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return join_group_aggregates(results, group_sizes, ["digest"]).select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


EXACT_DUPLICATES_SQL = f"""
    WITH own AS (SELECT doc_id, sha256({_TEXT}) AS text_sha256 FROM documents)
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, text_sha256
    FROM own WINDOW same AS (PARTITION BY text_sha256)"""


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, falling back to a tree-based model when no rule matches.

    The model is trained on ``labelled`` (``url`` and ``verdict``) if given, otherwise on labels from page content quality.
    """
    pages = read_table(spark, data_dir, "pages")
    model = train_url_model(
        label_by_content(sample_training_pages(pages)) if labelled is None else labelled
    )
    return classify_urls(apply_rules(pages, URL_RULES), model)


CONTENT_LABELS_SQL = r"""
    WITH shown AS (
        SELECT url, regexp_replace(html, '(?is)<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)'
            || '|<!--.*?(-->|$)|<[a-z/!][^>]*>?|&#?\w{1,10};', ' ', 'g') AS text
        FROM pages),
    counted AS (
        SELECT url, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
               len(regexp_extract_all(text, '[\pL\pM]')) AS letters, len(regexp_extract_all(text, '\p{Lu}')) AS capitals
        FROM shown)
    SELECT url, CASE WHEN letters < 100 OR letters < 0.85 * length(array_to_string(words, '')) OR 2 * capitals > letters
            OR list_unique(words) < least(3 * sqrt(len(words)), len(words) / 2) THEN 'block'
        WHEN letters IS NOT NULL THEN 'allow' END AS verdict
    FROM counted"""

URL_RULES_SQL = f"""
    WITH rules(rule) AS (VALUES {", ".join(f"('{rule}')" for rule in URL_RULES)}),
    own AS (
        SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule
    FROM own LEFT JOIN rules
        ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
    GROUP BY ALL"""


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's total word count, round-robin source weights 1, 2 and 3, and at most three epochs."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).shares()


# Water-filling: sources hit their caps in order of size-to-weight ratio. The true level is the highest candidate level.
SOURCE_TARGETS_SQL = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER earlier - source_size))
               / (sum(weight) OVER () - sum(weight) OVER earlier + weight) AS level
        FROM sources WINDOW earlier AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A third of the labels is held out for evaluation."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. Every match of ``LICENSE_PHRASES`` is reported, even if it is suppressed."""
    phrase_rules = [
        phrase_rule(phrase, label) for phrase, label in LICENSE_PHRASES.items()
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), [*phrase_rules, *load_default_rules()]
    )
    base_labels = sorted_labels(col("base"))
    return scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection.rule < len(phrase_rules)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join(sort_array(array_union(base_labels, "labels")), ",").alias("labels"),
        "score",
    )


LICENSE_PHRASES_SQL = rf"""
    WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, LICENSE_PHRASES.items()))}),
    own AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM own),
    onward AS (
        SELECT *, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, '') AS following
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    found AS (SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(following, phrase || ' '))
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM own LEFT JOIN found USING (doc_id) GROUP BY ALL"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or paraphrased."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


_BARE_WORDS = (
    rf"trim(regexp_replace({_TEXT}, '[\x00-\x2F\x3A-\x60\x7B-\x7F]+', ' ', 'g'))"
)

# Covers only verbatim leaks, in writing systems that separate words with spaces.
QUOTING_DOCUMENTS_SQL = f"""
    WITH texts AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
    items AS (SELECT {_BARE_WORDS} AS item FROM benchmark WHERE item <> '')
    SELECT DISTINCT doc_id FROM texts JOIN items ON contains(' ' || words || ' ', ' ' || item || ' ')"""


def write_and_verify_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    folder = resolve_output_folder(docs.sparkSession, out_dir)
    limit_arrow_batch_size(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(tokenize(docs, tokenizer_path, END_ID, by_word=True), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents table as token files and summarize the written output."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"), out_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    limit_arrow_batch_size(spark)
    return similarity_classes(read_table(spark, data_dir, "documents")).drop("digest")


JACCARD_LINKS_SQL = f"""
    WITH own AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    places AS (
        SELECT doc_id, len(words) AS n, unnest(words || ['']) AS word, generate_subscripts(words || [''], 1) AS place
        FROM own),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM places
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1) AND shingle IS NOT NULL),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id FROM sets a JOIN sets b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
    SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id"""


def shared_line_removal(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Remove lines of 40 or more characters that occur in at least five documents, and summarize what remains.

    The document with the largest id keeps the line. The corpus is backfilled into a new index by id range.
    """
    docs = read_table(spark, data_dir, "documents")
    buckets = max(spark.sparkContext.defaultParallelism, docs.count() // 1_000_000)
    index = LineIndex(
        spark, resolve_output_folder(spark, index_dir), min_chars=40, buckets=buckets
    )
    report = index.backfill(docs, "documents", min_docs=5).report()
    return report.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


_LINE_KEY = _LOWER.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SHARED_LINE_REMOVAL_SQL = f"""
    WITH own AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM own),
    keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
    common AS (
        SELECT key, max(doc_id) AS keep_id FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
    judged AS (SELECT *, coalesce(doc_id <> keep_id, false) AS dropped FROM keyed LEFT JOIN common USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""


def describe_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each trie node with the SHA-256 of the sorted, comma-joined ids of the conversations that end at it."""
    trie = build_prefix_trie(turns, conversations)
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("piece")
    chunks = (
        trie.endings.dropna()
        .groupBy("node_id", floor_div(col("conv_id"), 1 << 16).alias("piece_no"))
        .agg(joined_ids)
    )
    chunk_flags = chunks.groupBy("node_id").agg((count("*") == 1).alias("is_whole"))
    checksums = sha256_by_key(
        materialize(join_group_aggregates(chunks, chunk_flags, ["node_id"]), "endings"),
        "node_id",
        ",",
    )
    nodes = (
        trie.nodes.drop("parent_id", "turn_id")
        .join(checksums, "node_id", "left")
        .drop("node_id")
    )
    return nodes.fillna(EMPTY_SHA256, "sha256").withColumnRenamed(
        "sha256", "ends_sha256"
    )


def describe_repairs(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's faults and edits, with the SHA-256 of its repaired ``role:text`` lines.

    Ids found only in ``conversations`` have no turns and are reported as needing no repair.
    """
    limit_arrow_batch_size(turns.sparkSession)
    repairs = repair_conversations(turns)
    conv = TurnFields().conv()
    lines = transform("mended", lambda turn: concat_ws(":", turn.role, turn.text))
    chunk = when(size("mended") > 0, array_join(lines, "\n"))
    chunks = repairs.sections.select(
        "conv", col("section").alias("piece_no"), "is_whole", chunk.alias("piece")
    )
    report = repairs.report().withColumn("conv", conv).drop("conv_id")
    report = report.join(
        sha256_by_key(chunks, "conv", "\n").toDF("conv", "repaired_sha256"), "conv"
    )
    if conversations is not None:
        report = report.join(conversations.select(conv).distinct(), "conv", "full")
    defaults = {"audit": "", "repaired_sha256": EMPTY_SHA256}
    report_columns = (
        nvl2("audit", name, lit(defaults.get(name, 0))).alias(name)
        for name in report.columns[1:]
    )
    return report.select("conv.conv_id", *report_columns)
