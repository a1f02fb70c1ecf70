"""Find secrets in texts: by rules, and by formats learnt from what the rules find.

Rules find values after words such as ``password``, access keys and long hexadecimal numbers. The values,
labelled by their rule, and ordinary long runs of the same characters each make a prefix tree. States
of a tree whose continuations do not differ statistically are merged, which leaves a small
probabilistic automaton of that format. Every other long run in the texts is scored by all automata,
and is a secret if it is much likelier in one of the secrets' formats than among ordinary runs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import staged, text_or_empty

SAMPLE = 2_000      # distinct values of each label, by smallest hash, that an automaton learns from
FEWEST = 20         # below this many a label gets no automaton
LONGEST = 200       # characters of a value to learn from; values of any length are scored
ODDS = 1_000        # how much likelier a run must be as a secret
DOUBT = 0.05        # chance that two equal states count as different
SPREAD = 0.05       # of a state's probability, shared by characters not seen there
ALPHABET = 68       # characters of runs, and the end

KINDS = ("assign", "access", "hex", "format")
_RULES = (
    (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 1, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(r"[0-9a-f]{24,}"), 0, 24))      # whole runs, so shorter ones are never taken
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

Span = tuple[int, int, int]     # start, kind, end


def rule_spans(text: str) -> tuple[list[Span], list[str]]:
    """Spans found by the rules, by start and kind, and the secret value in each."""
    found = [(m.start(), kind, m.end(), m.group(group))
             for kind, (rule, group, least) in enumerate(_RULES) for m in rule.finditer(text)
             if len(m.group(group)) >= least]
    found.sort()
    return [f[:3] for f in found], [f[3] for f in found]


def other_runs(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of the long runs that overlap no span."""
    k, reached = 0, 0       # end of the spans that start before the run ends
    for m in _RUN.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reached = max(reached, spans[k][2])
            k += 1
        if reached <= m.start():
            yield m.span()


class Automaton:
    """A probabilistic automaton of a format, from examples.

    ``counts[s]`` has how often each character followed in state ``s``, and the end as ``""``;
    ``steps[s]`` has the states that follow.
    """

    def __init__(self, examples: list[str]):
        self.counts: list[dict[str, int]] = [{}]
        self.steps: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for c in text:
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                if c not in self.steps[state]:
                    self.steps[state][c] = len(self.steps)
                    self.counts.append({})
                    self.steps.append({})
                state = self.steps[state][c]
            self.counts[state][""] = self.counts[state].get("", 0) + 1
        self._merge_states()
        self.totals = [sum(c.values()) for c in self.counts]

    def _merge_states(self) -> None:
        """Keep the start; merge each next state with the kept one that fits best, if any does.

        The most frequent state goes first, as rare ones fit nearly everywhere.
        """
        kept, next_ = [0], [(0, c) for c in sorted(self.steps[0])]
        while next_:
            parent, c = max(next_, key=lambda n: sum(self.counts[self.steps[n[0]][n[1]]].values()))
            next_.remove((parent, c))
            state = self.steps[parent][c]
            if state in kept:
                continue
            same = max((k for k in kept if self._fit(k, state)), default=None,
                       key=lambda k: self._explained(k, state))
            if same is None:
                kept.append(state)
                next_ += [(state, d) for d in sorted(self.steps[state])]
            else:
                self.steps[parent][c] = same
                grown = self._fold(same, state)
                next_ += [(s, d) for s, d in grown if s in kept]

    def _fit(self, a: int, b: int) -> bool:
        """Whether two states and all that follow them could have the same frequencies."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.counts[a], self.counts[b]
            n, m = sum(x.values()), sum(y.values())
            bound = math.sqrt(math.log(2 / DOUBT) / 2) * (n ** -0.5 + m ** -0.5)
            if bound < 1:       # else no difference can be told
                if any(abs(x.get(c, 0) / n - y.get(c, 0) / m) > bound for c in x.keys() | y):
                    return False
                pairs += [(s, self.steps[b][c]) for c, s in self.steps[a].items()
                          if c in self.steps[b]]
        return True

    def _explained(self, a: int, b: int) -> float:
        """Log-likelihood of what followed in state ``b`` by the frequencies of ``a``."""
        x, n = self.counts[a], sum(self.counts[a].values())
        return sum(m * math.log((1 - SPREAD) * x.get(c, 0) / n + SPREAD / ALPHABET)
                   for c, m in self.counts[b].items())

    def _fold(self, a: int, b: int) -> list[tuple[int, str]]:
        """Add the tree below ``b`` to ``a``; returns the steps that are new."""
        pairs, new = [(a, b)], []
        while pairs:
            a, b = pairs.pop()
            for c, n in self.counts[b].items():
                self.counts[a][c] = self.counts[a].get(c, 0) + n
            for c, s in self.steps[b].items():
                if c in self.steps[a]:
                    pairs.append((self.steps[a][c], s))
                else:
                    self.steps[a][c] = s
                    new.append((a, c))
        return new

    def log_likelihood(self, text: str) -> float:
        """Of a text in this format; after a character not seen in its state, all are alike."""
        total, state = 0.0, 0
        for c in [*text, ""]:
            n = self.counts[state].get(c, 0) if state is not None else 0
            share = (1 - SPREAD) * n / self.totals[state] if n else 0
            total += math.log(share + (SPREAD if state is not None else 1) / ALPHABET)
            state = self.steps[state].get(c) if n else None
        return total


class Formats:
    """Automata of secrets and of ordinary runs."""

    def __init__(self, secrets: list[list[str]], ordinary: list[str]):
        self.secrets = [Automaton(x) for x in secrets if len(x) >= FEWEST]
        self.ordinary = Automaton(ordinary) if len(ordinary) >= FEWEST else None

    def is_secret(self, run: str) -> bool:
        usual = (self.ordinary.log_likelihood(run) if self.ordinary
                 else -(len(run) + 1) * math.log(ALPHABET))
        return any(a.log_likelihood(run) > usual + math.log(ODDS) for a in self.secrets)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = set()
        for text in batch.column("text").to_pylist():
            spans, secrets = rule_spans(text)
            values.update((s[1], v) for s, v in zip(spans, secrets) if len(v) <= LONGEST)
            values.update((3, text[a:b]) for a, b in other_runs(text, spans) if b - a <= LONGEST)
        kinds, texts = zip(*values) if values else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(texts, pa.string())],
                                         ["kind", "value"])


def learn_formats(docs: DataFrame) -> Formats:
    """Automata from ``SAMPLE`` values of each kind, which the rules label in ``docs``."""
    values = staged(docs.select(text_or_empty(docs).alias("text"))
                    .mapInArrow(_labelled, "kind int, value string").distinct(), "secret-values")
    of = [[r["value"] for r in values.where(F.col("kind") == k)
           .orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()]
          for k in range(len(KINDS))]
    return Formats(of[:-1], of[-1])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """The secrets in every text of ``docs``.

    Returns ``doc_id``, the numbers of spans by each rule ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256``, the digest of these spans, and ``spans``: all spans as ``kind:start:end`` by start
    and kind, joined by commas. Those found by their format have the kind ``format``. Places count
    characters, ends are exclusive. A null text is empty and has no spans; repeated rows are each
    searched. Without ``formats``, they are learnt from ``docs``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(formats or learn_formats(docs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans, _ = rule_spans(text)
                kinds = [s[1] for s in spans]
                more = [(a, 3, b) for a, b in other_runs(text, spans)
                        if sent.value.is_secret(text[a:b])]
                rows.append((*map(kinds.count, range(3)),
                             sha256(_written(spans).encode()).hexdigest(),
                             _written(sorted(spans + more))))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(docs["doc_id"].cast("long"), text_or_empty(docs).alias("text")).mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                "spans string")
