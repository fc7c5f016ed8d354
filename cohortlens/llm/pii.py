"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the standard spellings. A semi-Markov conditional random field adds
the spellings they miss, such as phone numbers without a country code and addresses with
a written-out @. It reads runs of digit groups, or of words joined by dots and at signs,
scores whole candidate segments (how many digits, how they are grouped and separated,
whether a checksum holds) and chooses boundaries and kinds of a run together with dynamic
programming over segments of bounded length."""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.spans import Span, digest, in_order, outside

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

RUN = re.compile(r"(?<![\w.+-])[(+]?[0-9](?:[\x20()./+-]{0,3}[0-9])+(?![\w])")
GROUP = re.compile(r"[0-9]+")
LABELS = ("other", "phone", "card", "ip")
MAX_GROUPS = 6

AT = re.compile(r"@|[\[({<]\x20?at\x20?[\])}>]|\x20at\x20", re.IGNORECASE)
JOINT = r"(?:\x20?[\[({<]\x20?(?:at|dot)\x20?[\])}>]\x20?|\x20(?:at|dot)\x20|[@.])"
MAIL_RUN = re.compile(rf"(?<![\w%+-])[\w%+-]++(?:{JOINT}[\w%+-]++)+", re.IGNORECASE)
MAIL_WORD = re.compile(rf"({JOINT})?([\w%+-]++)", re.IGNORECASE)
MAIL_LABELS = ("other", "email")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(GROUP.findall(text))


def emails(text: str) -> list[Span]:
    """Addresses from left to right, found from each @ so that long words cost no more."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns; kinds may overlap each other."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


def segment_features(run: str, groups: list[tuple[int, int]], first: int, last: int) -> list[float]:
    """What a whole candidate segment, from one digit group to another, looks like."""
    inside = groups[first : last + 1]
    sizes = [b - a for a, b in inside]
    between = {run[a:b] for (_, a), (b, _) in zip(inside, inside[1:])}
    count, before = sum(sizes), run[max(0, inside[0][0] - 1) : inside[0][0]]
    digits = "".join(run[a:b] for a, b in inside)
    return [
        1.0, count < 7, count in (7, 8, 9), count == 10, 10 < count < 14, 14 <= count <= 19, count > 19,
        sizes[-2:] == [3, 4], sizes[-3:] == [3, 3, 4], len(sizes) == 4 and set(sizes) == {4}, len(sizes) == 1, len(between) > 1,
        between == {"."}, between == {"-"}, between == {" "}, before == "+", before == "(",
        14 <= count <= 19 and luhn(digits), len(sizes) == 4 and between == {"."} and all(int(run[a:b][:4]) <= 255 for a, b in inside),
        sizes == [4, 2, 2] or sizes == [2, 2, 4], sizes == [2, 2, 4] and digits[0] == "0", between == {"/"},
        # National numbers: a single leading zero, or nine digits in the groups usual in Spain.
        digits[0] == "0" and digits[1:2] != "0" and 9 <= count <= 12, sizes == [2] * 5 and digits[0] == "0",
        sizes in ([3, 3, 3], [3, 2, 2, 2]) and digits[0] in "6789", sizes == [3, 3, 3],
        first > 0 and not before.strip(" ("), last + 1 < len(groups),
    ]


def lattice(run: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Digit groups of a run, its candidate segments by last group, and their features."""
    groups = [m.span() for m in GROUP.finditer(run)]
    segments = [(a, b) for b in range(len(groups)) for a in range(max(0, b - MAX_GROUPS + 1), b + 1)]
    return groups, segments, np.array([segment_features(run, groups, a, b) for a, b in segments], dtype=float)


def mail_features(words: list[tuple[str, str]], first: int, last: int) -> list[float]:
    """What a candidate address looks like; every word comes with what joins it to the one before."""
    joints = [joint.strip().lower() for joint, _ in words[first + 1 : last + 1]]
    ats = [n for n, joint in enumerate(joints) if "at" in joint or joint == "@"]
    after = joints[ats[0] + 1 :] if ats else []
    ending, one = words[last][1], len(ats) == 1 and bool(after)
    return [
        1.0, not ats, len(ats) > 1, one, one and joints[ats[0]] == "@", one and joints[ats[0]] not in ("@", "at"),
        one and joints[ats[0]] == "at" and "." in after, one and joints[ats[0]] == "at" and "." not in after,
        one and 2 <= len(ending) <= 6 and ending.isalpha(), one and not ending.isalpha(), first > 0 and bool(ats), last + 1 < len(words) and bool(ats),
    ]


def mail_lattice(run: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Words of a run, its candidate segments by last word, and their features."""
    found = list(MAIL_WORD.finditer(run))
    words = [(m[1] or "", m[2]) for m in found]
    segments = [(a, b) for b in range(len(words)) for a in range(max(0, b - 2 * MAX_GROUPS + 1), b + 1)]
    return [m.span(2) for m in found], segments, np.array([mail_features(words, a, b) for a, b in segments], dtype=float)


def segment_scores(segments, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each label for each segment; only single groups may be ``other``."""
    scores = features @ weights
    scores[[a < b for a, b in segments], 0] = -np.inf
    return scores


def best_segments(run: str, weights: np.ndarray, lattice=lattice, labels: tuple[str, ...] = LABELS) -> list[Span]:
    """The entities of the highest-scoring segmentation of a run."""
    groups, segments, features = lattice(run)
    scores = segment_scores(segments, features, weights)
    best = [(0.0, None)] + [(-np.inf, None)] * len(groups)
    for (a, b), row in zip(segments, scores):
        label = int(row.argmax())
        if best[a][0] + row[label] > best[b + 1][0]:
            best[b + 1] = (best[a][0] + row[label], (a, label))
    found, at = [], len(groups)
    while at:
        a, label = best[at][1]
        if label:
            start = groups[a][0] - (run[max(0, groups[a][0] - 1) : groups[a][0]] in ("(", "+"))
            found.append((labels[label], start, groups[at - 1][1]))
        at = a
    return found[::-1]


def gradient(segments, features: np.ndarray, gold: set[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of one labelled run, by forward and backward sums."""
    scores, n = segment_scores(segments, features, weights), segments[-1][1] + 1
    flat = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    for (a, b), s in zip(segments, flat):
        ahead[b + 1] = np.logaddexp(ahead[b + 1], ahead[a] + s)
    for (a, b), s in zip(reversed(segments), flat[::-1]):
        behind[a] = np.logaddexp(behind[a], behind[b + 1] + s)
    expected = np.exp(scores + np.array([ahead[a] + behind[b + 1] for a, b in segments])[:, None] - ahead[n])
    actual = np.array([[(a, b, k) in gold for k in range(weights.shape[1])] for a, b in segments], dtype=float)
    return features.T @ (actual - expected)


def labelled_run(draw: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """An invented run of one to three numbers with the segments that are personal data."""
    number = lambda shape: re.sub("d", lambda _: draw.choice("123456789"), shape)
    card = number("d" * 15)
    card += next(d for d in "0123456789" if luhn(card + d))
    wrong = card[:-1] + str((int(card[-1]) + draw.randint(1, 9)) % 10)
    fours = lambda digits, by: by.join(digits[i : i + 4] for i in range(0, 16, 4))
    kinds = [
        (1, lambda: number(draw.choice(["(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "+d ddd ddd dddd", "+dd ddd ddd dddd"]))),
        (1, lambda: number(draw.choice(["0d dd dd dd dd", "0d.dd.dd.dd.dd", "0dd ddddddd", "0ddd ddddddd", "0ddd/ddddddd", "(0dd) dddddddd", "0dddddddddd"]))),
        (1, lambda: draw.choice("679") + number(draw.choice(["dd ddd ddd", "dd dd dd dd"]))),
        (2, lambda: fours(card, draw.choice(["", " ", "-", "."]))),
        (3, lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))),
        (0, lambda: number(draw.choice(["dddd-dd-dd", "dd.dd.dddd", "0d.0d.dddd", "0d/dd/dddd", "dd/dd/dddd", "dddd", "dd", "d.d.d", "dd ddd", "dddddd", "dddddddddd", "ddddddddddddd", "ddd-dddd"]))),
        (0, lambda: fours(wrong, draw.choice(["", " "]))),
    ]
    text, gold, groups = "", set(), 0
    for _ in range(draw.randint(1, 3)):
        label, make = draw.choice(kinds)
        item = make()
        size = len(GROUP.findall(item))
        gold |= {(groups, groups + size - 1, label)} if label else {(g, g, 0) for g in range(groups, groups + size)}
        text, groups = f"{text} {item}".strip(), groups + size
    return text, gold


def labelled_mail_run(draw: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """An invented run of joined words, with the segment that is an address, if any."""
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvwéü") for _ in range(draw.randint(2, 9)))
    ending = lambda: draw.choice(["com", "org", "net", "de", "fr", "es", "info"])
    at, dot = draw.choice([("@", "."), (" [at] ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" (at) ", "(dot)"), (" at ", " dot ")])
    before, after = draw.randint(1, 2), draw.randint(1, 2)
    address = dot.join(word() for _ in range(before)) + at + dot.join([*(word() for _ in range(after)), ending()])
    size, kind = before + after + 1, draw.randrange(4)
    if kind == 0:  # a place or a web site
        text, size = f"{word()} at {word()}.{ending()}", 3
    elif kind == 1:
        text, size = draw.choice([f"{word()}.{word()}", f"{word()} at {word()}", f"{word()}@{word()}", f"{word()} dot {word()}"]), 2
    else:
        return address, {(0, size - 1, 1)}
    return text, {(n, n, 0) for n in range(size)}


def _fitted(runs: list, labels: int, rounds: int, draw: random.Random) -> np.ndarray:
    weights = np.zeros((runs[0][0][1].shape[1], labels))
    for turn in range(rounds):
        draw.shuffle(runs)
        for (segments, features), gold in runs:
            weights += 0.3 / (1 + turn) * (gradient(segments, features, gold, weights) - 0.001 * weights)
    return weights


@cache
def trained_weights(examples: int = 600, rounds: int = 12, seed: int = 11) -> np.ndarray:
    """Weights fitted on ``examples`` invented runs; the same on every call."""
    draw = random.Random(seed)
    return _fitted([(lattice(text)[1:], gold) for text, gold in (labelled_run(draw) for _ in range(examples))], len(LABELS), rounds, draw)


@cache
def trained_mail_weights(examples: int = 300, rounds: int = 8, seed: int = 12) -> np.ndarray:
    """The same for addresses."""
    draw = random.Random(seed)
    return _fitted([(mail_lattice(text)[1:], gold) for text, gold in (labelled_mail_run(draw) for _ in range(examples))], len(MAIL_LABELS), rounds, draw)


def added_mails(text: str, base: list[Span]) -> list[Span]:
    """Addresses that no base span holds whole. They may enclose base spans of addresses."""
    if not AT.search(text):
        return []
    found, weights = [], trained_mail_weights()
    for m in MAIL_RUN.finditer(text):
        if AT.search(m[0]):
            found += [(kind, m.start() + a, m.start() + b) for kind, a, b in best_segments(m[0], weights, mail_lattice, MAIL_LABELS)]
    return [
        (kind, start, end) for kind, start, end in found
        if all(end <= a or start >= b or (k == kind and start <= a and b <= end and (a, b) != (start, end)) for k, a, b in base)
    ]


def added_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """What the random field finds outside the base spans, and addresses around them."""
    mails, found = added_mails(text, base), []
    for m in RUN.finditer(text):
        if m.end() - m.start() >= 7 and not any(a <= m.start() and m.end() <= b for _, a, b in base):
            found += [(kind, m.start() + a, m.start() + b) for kind, a, b in best_segments(m[0], weights)]
    return mails + outside(found, base + mails)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the base spans, their digest, and all spans. A null
    text counts as empty; kinds may overlap among base spans. Added spans overlap no others,
    except that an added address may enclose the part of it that a base span holds."""
    weights = docs.sparkSession.sparkContext.broadcast(trained_weights())
    names = [f"n_{kind}" for kind in KINDS]

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base = base_spans(text or "")
                added = added_spans(text or "", base, weights.value)
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                rows.append((doc_id, *counts, digest(in_order(base, KINDS)), in_order(base + added, KINDS)))
            yield pd.DataFrame(rows, columns=["doc_id", *names, "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, base_sha256 string, spans string")


def masked(text: str, weights: np.ndarray) -> str:
    """The text with a label such as <phone> in place of personal data."""
    base = base_spans(text)
    out, free = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in base + added_spans(text, base, weights)):
        if end > free:
            out += [text[free:start], f"<{kind}>" if start >= free else ""]
            free = end
    return "".join(out) + text[free:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` (and ``n_chars`` brought up to
    date, where there is one). Null texts stay null and every row stays."""
    weights = docs.sparkSession.sparkContext.broadcast(trained_weights())

    @pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, weights.value) for t in texts], dtype=object)

    row: Column = F.col("row").withField("text", F.col("new"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("new").cast(docs.schema["n_chars"].dataType))
    return docs.select(F.struct("*").alias("row"), mask(F.col("text")).alias("new")).select(row.alias("row")).select("row.*")
