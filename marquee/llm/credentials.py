"""Secrets in texts: fixed patterns, widened by learned credential formats.

Fixed patterns find credentials by their surroundings or prefix.  The values
they find, labelled by kind, then teach the formats themselves: a prefix tree of
the values is folded into a probabilistic automaton by merging states whose
continuations are statistically alike.  Every other token of a text is scored by
how likely the automata are to produce it, so a credential that stands bare in
the text, without its usual surroundings, is found as well.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "format"
KINDS = (ASSIGN, ACCESS, HEX, LEARNED)  # the order of spans with the same start
ORDINARY = "ordinary"  # label of tokens that no pattern matched

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    "(" + "|".join("".join(f"[{c.upper()}{c}]" if c != "_" else "_" for c in word)
                   for word in KEYWORDS)
    + r")[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
TOKEN_CHARACTERS = "[A-Za-z0-9+/_.=-]"  # those of assigned values
TOKEN = re.compile(TOKEN_CHARACTERS + "{6,}")
TOKEN_BYTES = re.compile(TOKEN.pattern.encode())
PART = re.compile(r"[^.]+")
NAMED = re.compile(r"[^=]+=(?=[^=])")  # not the signs that pad a value's end

# Marks hexadecimal digits in a UTF-8 text, to pass over texts without a long run.
HEX_MARKS = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

REMEMBERED_LENGTH, REMEMBERED_TOKENS = 24, 1 << 17
EXAMPLES_PER_KIND = 2000
EXAMPLE_CHARACTERS = 1 << 19  # of the examples of a kind whose lengths have the same power of two
HASH_RANGE = 1 << 40
LEAST_EXAMPLES = 20
MERGE_CONFIDENCE = 0.05
MISSED_EXAMPLES = 0.02  # share of a format's examples that its threshold leaves out

SPAN_DDL = "struct<kind:string,start:int,end:int,value_start:int>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("value_start", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every fixed pattern's matches.

    Each pattern is matched by itself over the whole text, from the left and
    without overlap.  An assignment of a short value counts as matched, and is
    dropped only afterwards.
    """
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        spans += [(ASSIGN, m.start(), m.end(), m.start(2)) for m in ASSIGNMENT.finditer(text)
                  if m.end() - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [(ACCESS, m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text)]
    if b"x" * 24 in text.encode("utf-8", "surrogatepass").translate(HEX_MARKS):
        spans += [(HEX, m.start(), m.end(), m.start()) for m in HEX_DIGITS.finditer(text)]
    return spans


@dataclass
class Automaton:
    """A credential format: per state the chance to stop and the arcs to next states."""

    stop: list[float]  # logarithms, as are the chances of the arcs
    arcs: list[dict[str, tuple[int, float]]]
    shortest: int
    threshold: float = -math.inf

    def score(self, value: str) -> float:
        """Mean log-likelihood per character; minus infinity for an impossible value."""
        if len(value) < self.shortest:
            return -math.inf
        state, total = 0, 0.0
        for character in value:
            arc = self.arcs[state].get(character)
            if arc is None:
                return -math.inf
            state = arc[0]
            total += arc[1]
        return (total + self.stop[state]) / (len(value) + 1)


class _States:
    """A prefix tree whose states can be merged; arcs are [next state, times taken]."""

    def __init__(self, values: list[str]):
        self.seen, self.ends, self.arcs = [0], [0], [{}]
        for value in values:
            state = 0
            self.seen[0] += 1
            for character in value:
                arc = self.arcs[state].get(character)
                if arc is None:
                    arc = self.arcs[state][character] = [len(self.seen), 0]
                    self.seen.append(0)
                    self.ends.append(0)
                    self.arcs.append({})
                arc[1] += 1
                state = arc[0]
                self.seen[state] += 1
            self.ends[state] += 1

    def alike(self, a: int, b: int, bound: float) -> bool:
        """Whether the continuations of a state and of a subtree differ only by chance."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            margin = bound * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > margin:
                return False
            for character in self.arcs[a].keys() | self.arcs[b].keys():
                x, y = self.arcs[a].get(character), self.arcs[b].get(character)
                if abs((x[1] / n if x else 0) - (y[1] / m if y else 0)) > margin:
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def fold(self, state: int, subtree: int) -> None:
        """Add a subtree's counts to a state and the states behind it."""
        todo = [(state, subtree)]
        while todo:
            state, subtree = todo.pop()
            self.seen[state] += self.seen[subtree]
            self.ends[state] += self.ends[subtree]
            for character, (child, times) in self.arcs[subtree].items():
                arc = self.arcs[state].get(character)
                if arc is None:
                    self.arcs[state][character] = [child, times]
                else:
                    arc[1] += times
                    todo.append((arc[0], child))


def infer_automaton(values: list[str], confidence: float = MERGE_CONFIDENCE) -> Automaton:
    """Merge the prefix-tree states of some values into a probabilistic automaton.

    States are settled from the root outwards.  The next state joins the first
    settled one whose continuations agree with its own within the Hoeffding
    bound for ``confidence``; where none does, it is settled itself.
    """
    states = _States(values)
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    settled = {0: 0}  # state -> number in the automaton
    while True:
        arc = next((arc for s in settled for _, arc in sorted(states.arcs[s].items())
                    if arc[0] not in settled), None)
        if arc is None:
            break
        state = arc[0]
        twin = next((s for s in settled if states.alike(s, state, bound)), None)
        if twin is None:
            settled[state] = len(settled)
        else:
            arc[0] = twin
            states.fold(twin, state)
    log = lambda part, whole: math.log(part / whole) if part else -math.inf
    return Automaton(
        [log(states.ends[s], states.seen[s]) for s in settled],
        [{c: (settled[child], log(times, states.seen[s]))
          for c, (child, times) in states.arcs[s].items()} for s in settled],
        min(map(len, values)))


@dataclass
class Formats:
    """Automata of the credential kinds, and of ordinary tokens to compare with."""

    credentials: list[Automaton]
    ordinary: Automaton | None
    known: dict[str, bool] = field(default_factory=dict, repr=False)  # answers for short tokens, which recur

    @property
    def shortest(self) -> int:
        """Length below which no format explains anything."""
        return max(LEAST_ASSIGNED, min(f.shortest for f in self.credentials))

    def accepts(self, token: str) -> bool:
        """Whether a format explains the token well, and better than ordinary text does."""
        if len(token) > REMEMBERED_LENGTH:
            return self._explained(token)
        if token not in self.known:
            if len(self.known) >= REMEMBERED_TOKENS:
                self.known.clear()
            self.known[token] = self._explained(token)
        return self.known[token]

    def _explained(self, token: str) -> bool:
        usual = self.ordinary.score(token) if self.ordinary else -math.inf
        return any(f.score(token) >= max(f.threshold, usual) for f in self.credentials)


def infer_formats(examples: dict[str, list[str]]) -> Formats:
    """One automaton per kind with enough examples, thresholds set on the examples."""
    automata = {}
    for kind, values in sorted(examples.items()):
        if len(values) >= LEAST_EXAMPLES:
            automaton = infer_automaton(sorted(values))
            scores = sorted(map(automaton.score, values))
            automaton.threshold = scores[int(MISSED_EXAMPLES * len(scores))]
            automata[kind] = automaton
    ordinary = automata.pop(ORDINARY, None)
    return Formats(list(automata.values()), ordinary)


def _readings(token: str, least: int = LEAST_ASSIGNED) -> list[tuple[int, int]]:
    """(start, end) of what may be a credential in a token, the longest first.

    That is the token without the full stops around it, its parts between full
    stops, and of each of these what follows a name and its equals sign.
    """
    if "." not in token and "=" not in token:
        return [(0, len(token))]
    whole = (len(token) - len(token.lstrip(".")), len(token.rstrip(".")))
    found = {whole, *(m.span() for m in PART.finditer(token))}
    for start, end in list(found):
        if name := NAMED.match(token, start, end):
            found.add((name.end(), end))
    return sorted((f for f in found if f[1] - f[0] >= least), key=lambda f: (f[0] - f[1], f[0]))


def _free_tokens(text: str, spans: list[tuple[str, int, int, int]], least: int = LEAST_ASSIGNED):
    """Per token, the (start, end) of its readings of ``least`` characters that overlap no span."""
    starts, ends = [], []  # of the spans, joined where they overlap
    for start, end in sorted((s[1], s[2]) for s in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    tokens = TOKEN if least == LEAST_ASSIGNED else re.compile(f"{TOKEN_CHARACTERS}{{{least},}}")
    for match in tokens.finditer(text):
        free = []
        for start, end in _readings(match[0], least):
            start, end = start + match.start(), end + match.start()
            i = bisect_right(ends, start)
            if i == len(ends) or starts[i] >= end:
                free.append((start, end))
        if free:
            yield free


def ordinary_token(text: str, spans: list[tuple[str, int, int, int]]) -> str | None:
    """The token with the least hash of those that overlap no span."""
    if not spans:
        token = min(set(TOKEN_BYTES.findall(text.encode("utf-8", "surrogatepass"))), key=zlib.crc32, default=b"")
        readings = _readings(token.decode()) if token else []
        return token.decode()[slice(*readings[0])] if readings else None
    free = (text[slice(*readings[0])] for readings in _free_tokens(text, spans))
    return min(free, key=lambda t: zlib.crc32(t.encode()), default=None)


def labelled_values(docs: DataFrame, text_col: str = "text",
                    per_kind: int = EXAMPLES_PER_KIND) -> dict[str, list[str]]:
    """Distinct values by the kind of pattern that found them, and ordinary tokens.

    About ``per_kind`` of each kind at most, chosen by a hash, whatever the
    corpus's size, and fewer of very long values, which stay whole.  Each text offers one
    ordinary token, that with the least hash.
    """

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def values(texts: pa.Array) -> pa.Array:
        found = []
        for item in texts:
            text = item.as_py() or ""
            spans = pattern_spans(text)
            token = ordinary_token(text, spans)
            found.append([{"kind": k, "value": text[v:end].rstrip(".")} for k, _, end, v in spans]
                         + ([{"kind": ORDINARY, "value": token}] if token else []))
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    found = staged(docs.select(F.inline(values(F.col(text_col)))).distinct(), "credential-examples")
    size = F.floor(F.log2(F.length("value") + 1)).alias("size")
    share = found.groupBy("kind", size).agg(
        F.count("*").alias("n"), F.sum(F.length("value")).alias("characters")).select(
        "kind", "size", F.least(per_kind / F.sum("n").over(Window.partitionBy("kind")),
                                EXAMPLE_CHARACTERS / F.col("characters")).alias("share"))  # few rows
    place = F.pmod(F.xxhash64("value"), F.lit(HASH_RANGE)) / HASH_RANGE
    rows = (found.withColumn("size", size).join(F.broadcast(share), ["kind", "size"])
            .where(place < F.col("share")).select("kind", "value").collect())
    examples: dict[str, list[str]] = {}
    for kind, value in rows:
        examples.setdefault(kind, []).append(value)
    return examples


def find_secrets(text: str, formats: Formats) -> list[tuple[str, int, int, int]]:
    """All spans of one text, by start and then kind."""
    spans = pattern_spans(text)
    learned = []
    for readings in _free_tokens(text, spans, formats.shortest) if formats.credentials else ():
        taken = []  # what was accepted of this token, by start
        for start, end in readings:
            i = bisect_right(taken, (start, end))
            if ((i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or taken[i][0] >= end)
                    and formats.accepts(text[start:end])):
                taken.insert(i, (start, end))
        learned += taken
    spans += [(LEARNED, start, end, start) for start, end in learned]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, formats: Formats) -> Column:
    """Spans of all secrets of each text, by start and then kind (null text: none).

    Offsets count code points, ends are exclusive.  ``value_start`` is where
    the secret itself begins, behind the name and sign of an assignment.
    """

    @F.arrow_udf(f"array<{SPAN_DDL}>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "value_start"), s))
                          for s in find_secrets(t.as_py() or "", formats)] for t in texts], SPANS)

    return find(text)


def listed_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, formats: Formats, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mark``; names in front of them stay."""

    def blank(value: str) -> str:
        pieces, at = [], 0
        for _, _, end, start in sorted(find_secrets(value, formats), key=lambda s: s[3]):
            if start >= at:
                pieces += [value[at:start], mark]
            at = max(at, end)
        return "".join(pieces) + value[at:]

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([t.as_py() and blank(t.as_py()) for t in texts], pa.string())

    return redact(text)
