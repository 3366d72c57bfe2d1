"""Detect credentials in text, including under nested layers of URL, Unicode, base64 and compressed encoding.

The scan is a breadth-first search from the original text. Each layer is matched against the rules
and passed to every decoder, and the decoded layers are enqueued until no new ones appear. Layers
already seen for the same source span are skipped, which breaks cycles and deduplicates the output
of decoders that commute. Findings are mapped back through all layers to code point offsets in the
original text.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.decoders import DECODERS, Unwrapped
from shelfcast.llm.text import iter_text_chunks, sanitize_text

# Finding kind for a span that could not be decoded within the budget, such as a decompression bomb.
OPAQUE = "opaque"
FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
)
_ARROW_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.list_(pa.string()),
        }
    )
)


class SecretRule(NamedTuple):
    """A detection rule. The secret is the last group of `pattern`, or the full match; `least` is its minimum length."""

    kind: str
    pattern: str
    least: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]{16,}", 16),
)


class Finding(NamedTuple):
    """A detected secret: its code point span (end exclusive) and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


@dataclass(frozen=True)
class _Layer:
    text: str
    decoders: tuple[str, ...] = ()
    steps: tuple[Unwrapped, ...] = ()

    def unwrapped(self, limit: int) -> Iterator["_Layer"]:
        for decoder in DECODERS:
            for step in decoder.unwrap(decoder.pattern, self.text, max(limit, 0)):
                if step.text:
                    yield _Layer(
                        step.text, (*self.decoders, decoder.name), (*self.steps, step)
                    )

    def finding(self, kind: str, start: int, end: int) -> Finding:
        return Finding(kind, *self.origin(start, end), self.decoders)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.steps):
            start = step.source(start)[0]
            end = step.source(end - 1)[1]
        return start, end


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that detect or redact secrets. Rows are processed independently, with no shuffle.

    Rule patterns must be valid in both Python and RE2, and may span at most five words to be
    detected when partially escaped. Nesting depth is unlimited, but the total decoded size per
    text is capped at `budget_chars` plus `budget_factor` times its length. Anything left
    undecoded beyond that is reported as `OPAQUE`, never treated as clean.

    A finding spans only the secret or, with `whole_matches`, the rule's full match, such as an
    assignment including its variable name.
    """

    rules: tuple[SecretRule, ...] = RULES
    budget_chars: int = 2**23
    budget_factor: int = 16
    whole_matches: bool = False

    def findings(self, text: Column | str) -> Column:
        """Return an array of `Finding`, sorted by start, then rule order. Null and empty texts give an empty array."""

        @F.arrow_udf(FINDINGS_TYPE)
        def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, 2**22):
                yield pa.array(
                    self._for_suspects(texts, self.scan, []), _ARROW_FINDINGS
                )

        return find_secrets(sanitize_text(text))

    def redacted(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each run of overlapping findings with `mask`. Nulls and texts without findings are unchanged."""

        @F.arrow_udf("string")
        def redact_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, 2**22):
                yield pa.array(
                    self._for_suspects(
                        texts, lambda value: self._redact(value, mask), None
                    ),
                    pa.string(),
                )

        return F.coalesce(redact_secrets(sanitize_text(text)), text)

    def scan(self, text: str) -> list[Finding]:
        """Return the findings for a single text. Of duplicate findings, the one with the fewest layers is kept."""
        unique_findings: dict[tuple, Finding] = {}
        for finding in self._work_through(text):
            unique_findings.setdefault(finding[:3], finding)
        kinds = [*(rule.kind for rule in self.rules), OPAQUE]
        return sorted(
            unique_findings.values(),
            key=lambda finding: (finding.start, kinds.index(finding.kind), finding.end),
        )

    def _work_through(self, text: str) -> Iterator[Finding]:
        budget = self.budget_chars + self.budget_factor * len(text)
        queue = deque([_Layer(text)])
        seen = {(text, 0, len(text))}
        while queue:
            layer = queue.popleft()
            yield from self._matches(layer)
            for decoded in layer.unwrapped(budget):
                budget -= len(decoded.text)
                if budget < 0:
                    yield layer.finding(OPAQUE, 0, len(layer.text))
                    break
                if (
                    layer_key := (decoded.text, *decoded.origin(0, len(decoded.text)))
                ) not in seen:
                    seen.add(layer_key)
                    queue.append(decoded)

    def _matches(self, layer: _Layer) -> Iterator[Finding]:
        for rule in self.rules:
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                start, end = match.span(match.re.groups)
                if end - start >= rule.least:
                    yield layer.finding(
                        rule.kind,
                        *(match.span() if self.whole_matches else (start, end)),
                    )

    def _redact(self, text: str, mask: str) -> str | None:
        parts, cursor = [], 0
        for finding in self.scan(text):
            if finding.start > cursor or not parts:
                parts += [text[cursor : finding.start], mask]
            cursor = max(cursor, finding.end)
        return "".join(parts) + text[cursor:] if parts else None

    def _for_suspects(
        self, texts: pa.Array, func: Callable[[str], object], default: object
    ) -> list:
        """Apply `func` to texts that match any rule or decoder pattern, and return `default` for the rest.

        Most texts match nothing, so a single native regex pass filters them out without running Python.
        """
        patterns = [rule.pattern for rule in self.rules] + [
            decoder.pattern.pattern for decoder in DECODERS
        ]
        match_mask = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()
        return [
            func(texts[i].as_py()) if matched else default
            for i, matched in enumerate(match_mask)
        ]
