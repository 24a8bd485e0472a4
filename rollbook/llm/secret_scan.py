"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is a *blob*, content-addressed by its SHA-256. A scan cache records which blobs were
scanned with which version of each rule, and the offsets of the findings, but never the secrets
themselves. A run scans only the (blob, rule version) pairs missing from the cache, then joins the
findings back to every path and version that references the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.cells import column, quote_identifier
from rollbook.llm.screening import split_by_bloom_filter
from rollbook.llm.tasks import with_arrow_columns, map_batches, sanitise_text
from rollbook.operators.joins import lookup
from rollbook.sources.folders import Folder
from rollbook.sources.scratch import ScratchTable, create_scratch_folder, materialize
from rollbook.sources.versioned import VersionedTable

REDACTED = "[SECRET]"

_OFFSET_FIELDS = ("start", "end", "value_start", "value_end")
_SCAN_CACHE_SCHEMA = """
    blob binary,
    rules array<string>,
    findings array<struct<rule string, start long, end long, value_start long, value_end long>>
"""


@dataclass(frozen=True)
class Rule:
    """A detection rule reporting leftmost, non-overlapping matches whose value meets ``min_length``.

    The value is the sensitive part of the match, captured by ``group``. The pattern must behave
    identically in RE2, which prefilters the texts, and in ``re`` in ASCII mode, which finds the
    offsets.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, value_start, value_end)`` for each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield *match.span(), start, end


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules, plus credentials with a publicly documented format.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\\\r\n\t ]+)",
        1,
        32,
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule(
        "service_token", r"\b(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"
    ),
    Rule("url_password", r"://[^/:@\s]+:([^/@\s]+)@", 1, 6),
)


def _blob_key_columns(text: str, keys: Sequence[str]) -> list[Column]:
    """Build the ``blob`` content hash and ``ticket``, a key hash separating rows of one blob."""
    blob = F.unhex(F.sha2(sanitise_text(text), 256))
    return [blob.alias("blob"), F.xxhash64(*map(column, keys)).alias("ticket")]


def _scan(rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Scan batches of ``(blob, text, rules)`` to produce scan cache rows."""
    for batch in batches:
        # Deduplicate by blob, since rows with identical keys share a ticket.
        batch = batch.take(pc.index_in(batch["blob"].unique(), batch["blob"]))
        pending_rules = pc.list_flatten(batch["rules"])
        row_indices = pc.list_parent_indices(batch["rules"])
        findings = [[] for _ in range(len(batch))]
        for rule in rules:
            version = rule.version
            rule_rows = row_indices.filter(pc.equal(pending_rules, version))
            texts = (
                batch["text"]
                if len(rule_rows) == len(batch)
                else batch["text"].take(rule_rows)
            )
            for row in rule_rows.filter(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                spans = rule.spans(batch["text"][row].as_py())
                findings[row] += [(version, *span) for span in spans]
        yield [batch["blob"], batch["rules"], findings]


def _redact_spans(text: str, secrets: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (secret["value_start"], secret["value_end"]) for secret in secrets
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class BlobScanCache:
    """A cache of scan results, persisted at ``path`` or scoped to this application if omitted.

    ``versions_df`` has one row per file version: a text column and identifying ``keys``, such as
    a path and a commit. Keys may be null or duplicated. A null text is treated as the empty blob.
    An interrupted run commits nothing, and only one writer is supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ):
        if path is None:
            folder = create_scratch_folder(spark, "ledger")
            folder.remove_on_exit()
        else:
            folder = Folder(spark, path)
        self._table = VersionedTable(folder, _SCAN_CACHE_SCHEMA)
        self.rules = tuple(dict.fromkeys(rules))
        self.scanned_pairs = 0  # (blob, rule version) pairs scanned by this instance

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules]).cast("array<string>")

    def _unseen(self, index_df: DataFrame) -> ScratchTable:
        """Return the blobs that need scanning, each with one ``ticket`` and its pending ``rules``."""
        current_rules = self._rule_versions()
        cached_rules = F.flatten(
            F.collect_set(F.array_intersect("rules", current_rules))
        ).alias("seen")
        blobs_df = index_df.groupBy("blob").agg(F.min("ticket").alias("ticket"))
        joined_df = blobs_df.join(
            self._table.read().groupBy("blob").agg(cached_rules), "blob", "left"
        )
        pending_df = joined_df.withColumn(
            "rules", F.array_except(current_rules, F.coalesce("seen", F.array()))
        )
        return ScratchTable(
            pending_df.drop("seen").where("size(rules) > 0"),
            pairs=F.sum(F.size("rules")),
        )

    def _update(
        self,
        versions_df: DataFrame,
        text: str,
        keys: Sequence[str],
        index_df: DataFrame,
    ) -> None:
        """Scan pending blobs and commit the results to the cache.

        ``ticket`` salts the join key to spread a blob's duplicates, and selects one to scan.
        """
        pending = self._unseen(index_df)
        if pending.totals["pairs"]:
            texts_df = versions_df.select(
                *_blob_key_columns(text, keys), sanitise_text(text).alias("text")
            )
            pending_df = texts_df.join(pending.rows, ["blob", "ticket"])
            results_df = map_batches(
                pending_df, _SCAN_CACHE_SCHEMA, partial(_scan, self.rules)
            )
            self._table.commit(self._table.version() + 1, results_df)
            self.scanned_pairs += pending.totals["pairs"]
        pending.discard()

    def _secrets_by_blob(self) -> DataFrame:
        """Return ``(blob, secrets)`` for blobs with findings under the current rules."""
        rule_position = F.array_position(self._rule_versions(), F.col("rule")).cast(
            "int"
        )
        findings_df = self._table.read().select("blob", F.inline("findings"))
        findings_df = findings_df.withColumn("place", rule_position).where("place > 0")
        kinds = F.lit([rule.kind for rule in self.rules]).cast("array<string>")
        secrets = F.transform(
            F.array_sort(
                F.collect_set(F.struct("start", "place", *_OFFSET_FIELDS[1:]))
            ),
            lambda finding: F.struct(
                F.element_at(kinds, finding["place"]).alias("kind"),
                *[finding[name].alias(name) for name in _OFFSET_FIELDS],
            ),
        )
        return materialize(findings_df.groupBy("blob").agg(secrets.alias("secrets")))

    def scan(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        *,
        text: str = "text",
    ) -> DataFrame:
        """Scan for secrets and return only ``keys``, ``blob`` and ``secrets`` for each input row.

        ``secrets`` is an array of ``(kind, start, end, value_start, value_end)`` giving the offsets
        of each match and its value, sorted by start and then by rule order. It is empty if nothing
        was found. Findings of different kinds may overlap.
        """
        key_struct = F.struct(*map(column, keys)).alias("path")
        index_df = materialize(
            versions_df.select(*_blob_key_columns(text, keys), key_struct)
        )
        self._update(versions_df, text, keys, index_df)
        return lookup(index_df, self._secrets_by_blob(), ["blob"]).select(
            "path.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("secrets", F.array()).alias("secrets"),
        )

    def redact(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        *,
        text: str = "text",
        marker: str = REDACTED,
    ) -> DataFrame:
        """Replace each contiguous span of secret values with a single ``marker``.

        All rows and columns are preserved. Null texts and texts without secrets are unchanged.
        """
        index_df = materialize(versions_df.select(*_blob_key_columns(text, keys)))
        self._update(versions_df, text, keys, index_df)
        keyed_df = versions_df.select(
            *_blob_key_columns(text, keys), F.struct("*").alias("row")
        )
        secrets_df = self._secrets_by_blob()
        candidates_df, clean_df = split_by_bloom_filter(keyed_df, secrets_df, "blob")
        joined_df = lookup(candidates_df, secrets_df, ["blob"], key_source=index_df)

        def redact_batch(texts: pa.Array, spans: pa.Array) -> list:
            pairs = zip(texts.to_pylist(), spans.to_pylist())
            return [
                [_redact_spans(*pair, marker) if pair[1] else None for pair in pairs]
            ]

        original_text = F.col("row")[text]
        redacted_df = with_arrow_columns(
            joined_df,
            "text string",
            redact_batch,
            F.make_valid_utf8(original_text),
            F.col("secrets"),
        )
        redacted_row = F.col("row").withField(
            quote_identifier(text), F.coalesce("text", original_text)
        )
        return (
            redacted_df.select(redacted_row.alias("row"))
            .select("row.*")
            .union(clean_df.select("row.*"))
        )
