"""Detect and remove benchmark text in a training corpus, using only native Spark expressions.

The benchmark's windows (n-grams) of normalised words are hashed into a set, which is broadcast.
Every window of every document is looked up in that set without a shuffle. The few candidate matches
are then verified against the exact benchmark phrases, so a hash collision never counts as a hit.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import quoted
from cohortgate.functions.text import ascii_lower
from cohortgate.llm.execution import sanitize_text
from cohortgate.operators.bloom import BloomFilter, BloomShape
from cohortgate.operators.joins import BROADCAST_BYTES
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import materialize, materialize_counted

WINDOW_WORDS = 10
# Long texts are tokenised in segments of this many words.
SEGMENT_WORDS = 2**17

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]+"
# Per-row overhead of a broadcast table, excluding its string and array data.
_ROW_BYTES = 32


def _with_words(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenise each ``text`` into normalised ``words`` and their ``hashes``."""
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD), 0).alias("words")
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return texts.select(*keep_cols, words).withColumn("hashes", hashes)


def _split_into_segments(texts: DataFrame, overlap: int) -> DataFrame:
    """Split each ``text`` into segments of ``SEGMENT_WORDS`` words plus ``overlap`` more.

    ``first_word`` is the segment's word offset within the text.
    """
    words_template = f"(?:[{_SEPARATORS}]*+{_WORD}+){{1,%d}}+"
    pattern = rf"\G(?=({words_template % (SEGMENT_WORDS + overlap)})){words_template % SEGMENT_WORDS}"
    # Every word except the last takes at least two bytes, including its separator.
    is_long = F.octet_length("text") > 2 * SEGMENT_WORDS
    segments = F.when(is_long, F.regexp_extract_all("text", F.lit(pattern)))
    exploded = F.posexplode_outer(segments.otherwise(F.array("text")))
    return texts.select("text_key", exploded).selectExpr(
        "text_key",
        f"coalesce(pos, 0) * {SEGMENT_WORDS} AS first_word",
        "coalesce(col, '') AS text",
    )


def _window_hash(max_length: int) -> Column:
    """Hash the ``length`` words beginning at ``start``. ``xxhash64`` ignores the null padding."""
    hash_args = (
        f"IF({n} < length, get(hashes, start + {n}), NULL)" for n in range(max_length)
    )
    return F.expr(f"xxhash64({', '.join(hash_args)}) AS hash")


def _phrase_expr() -> Column:
    return F.expr("concat_ws(' ', slice(words, start + 1, length))")


def _build_hash_set(windows: DataFrame) -> DataFrame:
    """Return the window hashes plus an empty-window sentinel, so every document keeps a row."""
    sentinel = windows.sparkSession.range(1, numPartitions=1).selectExpr(
        "xxhash64(NULL)"
    )
    return windows.select("hash").union(sentinel)


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even if their ids are shared or null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("digest"))


def _merge_hits_into_spans(hits_df: DataFrame, max_length: int) -> DataFrame:
    """Merge each row's sorted, overlapping or adjacent ``hits`` into ``spans`` and count the words.

    After keeping only the longest hit per start, at most ``max_length`` earlier hits can reach the
    next one. Span boundaries can therefore be found with a bounded lookback, in time linear in the
    number of hits.
    """
    prev_ends = ", ".join(
        f"get(hits, n - {lag}).end" for lag in range(1, max_length + 1)
    )
    steps = f"""transform(sequence(0, size(hits)),
        n -> struct(get(hits, n).start AS start, greatest(NULL, {prev_ends}) AS reach))"""
    edges = f"filter({steps}, step -> coalesce(step.start > step.reach, true))"
    spans = """transform(slice(edges, 2, size(edges)),
        (edge, n) -> struct(get(edges, n).start AS start, edge.reach AS end))"""
    longest_per_start = (
        "filter(hits, (hit, n) -> NOT get(hits, n + 1).start <=> hit.start)"
    )
    # The explode blocks predicate pushdown, so a filter on n_hit does not recompute the merge.
    return (
        hits_df.withColumn("hits", F.expr(longest_per_start))
        .selectExpr("* EXCEPT (hits)", f"{edges} AS edges")
        .selectExpr("* EXCEPT (edges)", f"explode(array({spans})) AS spans")
        .selectExpr(
            "*", "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit"
        )
    )


def _replace_spans(marked: DataFrame, replacement: str) -> DataFrame:
    """Replace each of the ``spans`` in the text of each ``doc`` with ``replacement``."""
    text = F.when(F.col("spans").isNotNull(), sanitize_text("doc.text"))
    # One match per segment, from its first word up to the first word of the next segment.
    pattern = rf"\G[{_SEPARATORS}]*+(?:{_WORD}+[{_SEPARATORS}]*+){{1,{SEGMENT_WORDS}}}+"

    def clean_segment(segment: Column, index: Column) -> Column:
        start = index * SEGMENT_WORDS
        stop = (index + 1) * SEGMENT_WORDS
        spans = F.filter(
            "spans", lambda span: (span["start"] < stop) & (span["end"] > start)
        )
        tokenized = F.struct(
            F.regexp_extract_all(segment, F.lit(f"{_WORD}|{_GAP}"), 0).alias("tokens"),
            spans.alias("spans"),
            # Words and gaps alternate, so word n is token 2n, or 2n + 1 after a leading gap.
            (segment.rlike(rf"\A{_GAP}").cast("int") - 2 * start).alias("shift"),
        )
        return F.transform(F.array(tokenized), rebuild_segment)[0]

    def rebuild_segment(tokenized: Column) -> Column:
        tokens = tokenized["tokens"]
        spans = tokenized["spans"]
        shift = tokenized["shift"]
        keep_starts = F.transform(spans, lambda span: 2 * span["end"] - 1 + shift)
        keep_stops = F.transform(spans, lambda span: 2 * span["start"] + shift)

        def build_fragment(start: Column, stop: Column) -> Column:
            length = F.greatest(F.coalesce(stop, F.size(tokens)) - start, F.lit(0))
            # A span that started in an earlier segment already had its replacement emitted there.
            suffix = F.when(stop >= 0, replacement)
            return F.concat_ws("", F.slice(tokens, start + 1, length), suffix)

        return F.concat_ws(
            "", F.zip_with(F.array_prepend(keep_starts, 0), keep_stops, build_fragment)
        )

    segments = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), clean_segment)
    new_text = F.coalesce(F.array_join(segments, ""), "doc.text")
    return marked.withColumn("doc", F.col("doc").withField("text", new_text))


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of a benchmark's distinct windows, with their ``phrase``, ``hash`` and ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item. A shorter item forms a single window, and an item with
    no words forms none. A document's word is *hit* if it falls within any occurrence of a window.

    Null texts have no words. Rows with the same ``item_id`` are treated as one item. An item with a
    null id still produces hits but is omitted from ``item_ids``. Every document row gets its own
    result, even if it is a duplicate or its id is null or shared. Extra columns are ignored for
    matching and preserved by the cleaning methods. An empty benchmark produces no hits, and an
    empty corpus produces no rows. Long texts are scanned in overlapping segments, so a task holds a
    few copies of the text but only one segment's words.

    No broadcast exceeds ``max_bytes``. A larger hash set is replaced by a Bloom filter of that
    size, and a larger phrase table is verified with a shuffle join. The results are the same.
    """

    windows: DataFrame
    lengths: tuple[int, ...]
    n_bytes: int
    max_bytes: int
    bloom: BloomFilter | None

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        window: int = WINDOW_WORDS,
        max_bytes: int = BROADCAST_BYTES,
    ) -> BenchmarkIndex:
        """Build the index from a DataFrame with ``item_id`` and ``text`` columns."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        items = benchmark.select(
            F.col("item_id").cast("string"), sanitize_text().alias("text")
        )
        windows = materialize(
            _with_words(items, "item_id")
            .filter("size(words) > 0")
            .withColumn("length", F.least(F.size("words"), F.lit(window)))
            .withColumn("start", F.expr("explode(sequence(0, size(words) - length))"))
            .groupBy(_phrase_expr().alias("phrase"), _window_hash(window), "length")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        row_size = f"{_ROW_BYTES} * (2 + size(item_ids)) + octet_length(phrase || string(item_ids))"
        n_windows, n_bytes, lengths = windows.selectExpr(
            "count(*)", f"coalesce(sum({row_size}), 0)", "collect_set(length)"
        ).first()
        bloom = None
        if n_windows * _ROW_BYTES > max_bytes:
            shape = BloomShape.for_keys(n_windows, max_bytes)
            bloom = BloomFilter.build(_build_hash_set(windows), shape)
        return cls(
            windows, tuple(sorted(lengths)) or (window,), n_bytes, max_bytes, bloom
        )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

        ``spans`` are the runs of hit words, as zero-based word offsets from ``start`` (inclusive)
        to ``end`` (exclusive). ``item_ids`` are the ids of the matching items, as sorted strings.
        """
        per_doc = self._scan(docs).withColumn(
            "copy", F.expr("explode(sequence(1, n_copies))")
        )
        return per_doc.select(
            "text_key.doc_id", "n_words", "n_hit", "spans", "item_ids"
        )

    def drop_documents(self, docs: DataFrame, max_share: float = 0.0) -> DataFrame:
        """Drop the documents whose fraction of hit words exceeds ``max_share``."""
        marked = self._marked(docs, F.col("n_hit") > max_share * F.col("n_words"))
        return marked.filter("spans IS NULL").select("doc.*")

    def remove_spans(self, docs: DataFrame, replacement: str = "") -> DataFrame:
        """Return all documents, replacing each span, first word to last, with ``replacement``.

        All other characters, and the texts of clean documents, are unchanged. The words on either
        side of a span become adjacent and may form a new match; :meth:`scrub` handles that case.
        """
        return _replace_spans(
            self._marked(docs, F.col("n_hit") > 0), replacement
        ).select("doc.*")

    def scrub(self, docs: DataFrame, replacement: str = "") -> DataFrame:
        """Repeat :meth:`remove_spans` until no document contains a benchmark window.

        Only documents modified in the previous iteration are materialised and rescanned. Each
        iteration removes words from all of them, so the loop terminates as long as ``replacement``
        contains no words.
        """
        if re.search(_WORD, replacement):
            raise ValueError(
                "a replacement with words could itself form benchmark text"
            )
        clean_dfs, n_modified = [], None
        while n_modified != 0:
            marked = self._marked(docs, F.col("n_hit") > 0)
            clean_dfs.append(marked.filter("spans IS NULL").select("doc.*"))
            modified = _replace_spans(marked.filter("spans IS NOT NULL"), replacement)
            docs, n_modified = materialize_counted(modified.select("doc.*"))
        return union_by_name(clean_dfs)

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return the hash-matched windows as phrases, plus an empty sentinel window per segment."""
        texts = docs.select(
            _document_key().alias("text_key"), sanitize_text().alias("text")
        )
        lengths = F.when(F.col("start") < 0, F.lit([0])).otherwise(
            F.lit(list(self.lengths))
        )
        starts = f"sequence(-1, least(size(words), {SEGMENT_WORDS}) - 1)"
        windows = (
            _with_words(
                _split_into_segments(texts, max(self.lengths) - 1),
                "text_key",
                "first_word",
            )
            .withColumn("start", F.explode(F.expr(starts)))
            .withColumn("length", F.explode(lengths))
            .filter("start + length <= size(words)")
            .select("*", _window_hash(max(self.lengths)))
        )
        return self._screen(windows).select(
            "text_key",
            F.expr("bigint(first_word + size(words)) AS n_words"),
            F.expr("first_word + start AS place"),
            "length",
            # Sentinel rows use the document key as their join key to avoid skew in a shuffle join.
            # Its string form contains a comma, so it never matches a real phrase.
            F.when(F.col("length") > 0, _phrase_expr())
            .otherwise(F.col("text_key").cast("string"))
            .alias("phrase"),
        )

    def _screen(self, windows: DataFrame) -> DataFrame:
        if self.bloom:
            return self.bloom.screen(windows)
        return windows.join(
            F.broadcast(_build_hash_set(self.windows)), "hash", "left_semi"
        )

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Scan the texts in a single pass, returning one row per distinct ``text_key``."""
        phrases = self._lookup(self.windows.select("phrase", "item_ids"), self.n_bytes)
        hit = F.expr(
            "IF(item_ids IS NULL, NULL, struct(place AS start, place + length AS end))"
        )
        item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        hits_df = (
            self._candidates(docs)
            .join(phrases, "phrase", "left")
            .groupBy("text_key")
            .agg(
                F.max("n_words").alias("n_words"),
                F.count_if(F.col("place") < 0).alias("n_copies"),
                F.sort_array(F.collect_set(hit)).alias("hits"),
                item_ids.alias("item_ids"),
            )
        )
        return _merge_hits_into_spans(hits_df, max(self.lengths))

    def _marked(self, docs: DataFrame, condition: Column) -> DataFrame:
        """Wrap each row in a ``doc`` struct and attach its ``spans`` if ``condition`` holds."""
        spans_df, n_bytes = materialize_counted(
            self._scan(docs).filter(condition).select("text_key", "spans"),
            f"{_ROW_BYTES} * (3 + size(spans))",
        )
        keyed_docs = docs.select(
            F.struct(*map(quoted, docs.columns)).alias("doc"),
            _document_key().alias("text_key"),
        )
        return keyed_docs.join(self._lookup(spans_df, n_bytes), "text_key", "left")

    def _lookup(self, table: DataFrame, n_bytes: int) -> DataFrame:
        return F.broadcast(table) if n_bytes <= self.max_bytes else table.hint("merge")
