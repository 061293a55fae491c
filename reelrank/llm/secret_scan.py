"""Detect and redact credentials, including those inside arbitrarily nested encodings.

A worklist is seeded with the text. Each layer on it is matched against the rules and then decoded
with every applicable encoding, until no new layers are found. Layers are deduplicated by digest,
so a repeated layer, even one that contains itself, is linked to its parent but decoded only once.
Findings are then mapped back through the parent links to spans of the original text.

Texts are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.llm import arrays
from reelrank.llm.wrappings import STANDARD_CODECS, Span, Encoding

# The kind reported for an encoded span whose decoded size would exceed the scanner's limit.
OVERSIZED = "oversized"

_RESULT_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, wrappings: ARRAY<STRING>>>,"
    " redacted STRING"
)


@dataclass(frozen=True)
class DetectionRule:
    """Detects leftmost non-overlapping matches whose ``group`` has at least ``min_length`` bytes.

    ``hint`` is an RE2 pattern used as a fast prefilter. It must match every text the rule matches.
    """

    kind: str
    pattern: re.Pattern[bytes]
    hint: str = ""
    group: int = 0
    min_length: int = 1

    def spans(self, data: bytes) -> Iterator[Span]:
        """Return the spans of the secrets this rule finds in a single layer."""
        matches = self.pattern.finditer(data)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


def make_rule(
    kind: str, pattern: str, group: int = 0, min_length: int = 1
) -> DetectionRule:
    """Build a rule using ``pattern`` as its own hint; it must behave the same in Python and RE2."""
    return DetectionRule(kind, re.compile(pattern.encode()), pattern, group, min_length)


DEFAULT_RULES = (
    make_rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    make_rule("access", "AKIA[A-Z0-9]{16,}"),
    make_rule("hex", "[0-9a-f]{24,}"),
)


class Secret(NamedTuple):
    """The half-open span of a secret, with its encodings (``wrappings``) listed outermost first."""

    kind: str
    start: int
    end: int
    wrappings: tuple[str, ...]


def _digest(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


def _redact(data: bytes, secrets: Sequence[Secret], mask: bytes) -> bytes:
    """Replace each run of overlapping secrets with one mask. Secrets must be sorted by start."""
    parts, offset = [], 0
    for secret in secrets:
        if secret.start >= offset:
            parts.append(data[offset : secret.start])
        offset = max(offset, secret.end)
    return mask.join([*parts, data[offset:]])


def _to_code_point_offsets(data: bytes, secrets: Sequence[Secret]) -> list[Secret]:
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    spans = np.array([(secret.start, secret.end) for secret in secrets])
    spans = (spans - continuation_offsets.searchsorted(spans)).tolist()
    return [
        secret._replace(start=start, end=end)
        for secret, (start, end) in zip(secrets, spans)
    ]


def _drop_stream_overruns(secrets: dict[Secret, bool | None]) -> list[Secret]:
    """Drop duplicate findings in a compressed stream that extend past the end of the stream.

    Unescaping one time too many shortens a stream, so the decoder consumes the text after it.
    ``secrets`` maps each secret to whether its outermost stream terminated properly, or to None if
    it is not in a stream.
    """
    terminated_secrets = sorted(
        (secret for secret, terminated in secrets.items() if terminated), reverse=True
    )
    earliest_ends = {
        (secret.kind, secret.start): secret.end for secret in terminated_secrets
    }
    return [
        secret
        for secret, terminated in secrets.items()
        if terminated is None
        or secret.end <= earliest_ends.get((secret.kind, secret.start), secret.end)
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Applies ``rules`` to texts, recursively decoding the encodings in ``wrappings``.

    To guard against decompression bombs, the total decoded size per text is limited to
    ``max_bytes`` plus ``max_growth`` times the text's size. An encoded span that would exceed the
    limit is reported as :data:`OVERSIZED`, so it is redacted rather than passed through unscanned.
    """

    rules: Sequence[DetectionRule] = DEFAULT_RULES
    wrappings: Sequence[Encoding] = STANDARD_CODECS
    mask: str = "<SECRET>"
    max_bytes: int = 64 * 2**20
    max_growth: int = 32

    def scan(self, texts: pa.Array) -> list[tuple[list[Secret], str | None]]:
        """Return each text's sorted secrets and its redacted form, or None if it has no secrets."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        hints = [step.hint for step in (*self.rules, *self.wrappings)]
        matches = [pc.match_substring_regex(texts, hint) for hint in hints]
        hint_mask = np.column_stack(
            [match.to_numpy(zero_copy_only=False) for match in matches]
        )
        kinds = [*(rule.kind for rule in self.rules), OVERSIZED]

        results = [([], None)] * len(texts)
        for row in np.flatnonzero(hint_mask.any(axis=1)):
            data = texts[row].as_py()
            rules = list(compress(self.rules, hint_mask[row]))
            encodings = list(
                compress(self.wrappings, hint_mask[row, len(self.rules) :])
            )
            if secrets := self._search(data, rules, encodings):
                secrets.sort(
                    key=lambda secret: (
                        secret.start,
                        kinds.index(secret.kind),
                        secret.end,
                    )
                )
                redacted = _redact(data, secrets, self.mask.encode()).decode(
                    errors="replace"
                )
                results[row] = _to_code_point_offsets(data, secrets), redacted
        return results

    def _search(
        self, text: bytes, rules: Sequence[DetectionRule], encodings: Sequence[Encoding]
    ) -> list[Secret]:
        """Find the secrets in a text. ``rules`` and ``encodings`` only restrict the root layer."""
        root = _digest(text)
        budget = self.max_bytes + self.max_growth * len(text)
        worklist = deque([(root, text, rules, encodings)])
        seen = {root}
        parents, findings = defaultdict(list), deque()
        while worklist:
            layer, data, rules, encodings = worklist.popleft()
            findings.extend(
                (layer, Secret(r.kind, *span, ()))
                for r in rules
                for span in r.spans(data)
            )
            for name, _, decode in encodings:
                for decoded, to_source_span, terminated in decode(data, budget):
                    if decoded is None:
                        findings.append(
                            (layer, Secret(OVERSIZED, *to_source_span(0, 0), (name,)))
                        )
                        continue
                    child = _digest(decoded)
                    budget = budget - len(decoded)
                    parents[child].append((layer, name, to_source_span, terminated))
                    if child not in seen:
                        seen.add(child)
                        worklist.append((child, decoded, self.rules, self.wrappings))

        # Traverse breadth-first so a span with several paths keeps the shortest encoding chain.
        visited = set()
        secrets = {}
        queue = deque((*finding, None) for finding in findings)
        while queue:
            layer, (kind, start, end, names), stream_terminated = queue.popleft()
            if (layer, kind, start, end) in visited:
                continue
            visited.add((layer, kind, start, end))
            if layer == root:
                secrets[Secret(kind, start, end, names)] = stream_terminated
            for parent, name, to_source_span, terminated in parents[layer]:
                parent_secret = Secret(
                    kind, *to_source_span(start, end), (name, *names)
                )
                queue.append(
                    (
                        parent,
                        parent_secret,
                        stream_terminated if terminated is None else terminated,
                    )
                )
        return _drop_stream_overruns(secrets)


DEFAULT_SCANNER = SecretScanner()


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER
) -> DataFrame:
    """Add each text's ``secrets`` and a ``redacted`` copy of the text with those secrets masked.

    Each secret has a ``kind``, a half-open span in code points and a list of encodings
    (``wrappings``), which is empty for plaintext. The span covers the encoded form of the secret,
    or the entire stream if it is compressed. Spans may overlap and are sorted by start, then rule
    order, then end.

    Null and empty texts have no secrets and are unchanged. Long texts are not truncated. Only
    ``text`` is read, so null ids are preserved and duplicate rows get identical results. Empty
    input gives empty output. Existing ``secrets`` and ``redacted`` columns are overwritten; all
    other columns are preserved.
    """
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), result_type)

    scanned = docs.withColumn(
        "secrets", arrays.text_function(scan_batch, _RESULT_SCHEMA, 2**22)("text")
    )
    redacted = coalesce(scanned["secrets.redacted"], "text")
    return scanned.withColumns(
        {"secrets": scanned["secrets.secrets"], "redacted": redacted}
    )
