"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes good or bad, or abstains.
No rule decides alone: expectation maximisation over the whole corpus
estimates how often each rule is right about good and about bad documents,
and a document is kept when its posterior probability of being good is at
least one half. Everything that reads texts is a column expression; only the
table of vote patterns, at most 3 ** rules rows, comes to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.llm.text import free_name, let, words

#: Marks that end sentences in scripts other than Latin; most stand there without a gap behind them.
#: The range in front settles most characters at once, without a look at the list.
OTHER_MARKS = (
    r"[\u0589-\x{10FFFF}&&[\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0F0D\u0F0E\u104A\u104B\u1362\u1367\u1368\u166E"
    r"\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049"
    r"\u2CF9-\u2CFB\u2E2E\u2E3C\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB"
    r"\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61\x{10A56}\x{10A57}\x{11047}\x{11048}\x{110BE}-\x{110C1}\x{11141}-\x{11143}\x{111C5}\x{111C6}"
    r"\x{11238}\x{11239}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{11641}\x{11642}\x{11944}\x{11C41}\x{11C42}\x{16A6E}\x{16A6F}\x{16AF5}\x{1DA88}]]"
)

SIGNALS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_sentence_ends",
]


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(s: Column) -> Column:
            repeated = F.filter(
                s,
                lambda x, j: F.coalesce(F.get(s, j - 1)["w"] == x["w"], F.lit(False))
                | F.coalesce(F.get(s, j + 1)["w"] == x["w"], F.lit(False)),
            )
            return F.transform(repeated, lambda x: x["i"])

        return F.size(
            F.array_distinct(F.flatten(F.transform(let(ordered, starts), lambda i: F.array(i, i + 1, i + 2))))
        )

    # The last two hashes cover fewer than three words; each is unlike all others.
    windows = F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def signals(text: Column) -> Column:
    """The measured traits of a text as one struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measure(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("n_words"),
            F.length(F.array_join(tokens, "")).alias("word_chars"),
            _repeated_words(tokens).alias("n_repeat_words"),
        )

    by_word = let(words(text), measure)
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
    return let(
        F.struct(by_word.alias("w"), by_line.alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].cast("long").alias("n_words"),
            m["w"]["word_chars"].cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (m["l"]["n"] - m["l"]["kinds"]).cast("long").alias("n_dup_lines"),
            m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
            m["l"]["n"].cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[.!?](?=[\x20\x09-\x0D]|$)|" + OTHER_MARKS)).cast("long").alias("n_sentence_ends"),
        ),
    )


def base_failed(s: Column) -> Column:
    """Texts of under 50 words, and texts of which more than half the words lie in repeated windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def votes(s: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 where it abstains.

    Most rules look for one fault. They abstain where it is absent, because
    a text without that fault may still have others. A text without any
    sentence mark may be a poem or a list, so its sentences say nothing; nor do
    they where words are not set apart.
    """
    symbols = s["n_symbols"] / F.greatest(s["n_words"], F.lit(1))
    length = s["word_chars"] / F.greatest(s["n_words"], F.lit(1))
    same_lines = s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))
    repeated = s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1))
    capitals = s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1))
    ends = s["n_sentence_ends"] / F.greatest(s["n_words"], F.lit(1))

    def fault(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    return {
        "symbols": fault(symbols > 0.3),
        "word_length": fault((length < 2) | (length > 15)),
        "same_lines": fault(same_lines > 0.4),
        "repetition": fault(repeated > 0.45),
        "capitals": fault(capitals > 0.4),
        "sentences": F.when((ends == 0) | (length > 15), 0).when((ends < 0.002) | (ends > 0.6), -1).when(ends.between(0.02, 0.4), 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """What the votes say: the log odds of a good document before any vote, and what each rule's vote adds."""

    prior: float
    weights: dict[str, dict[int, float]]

    def probability(self, ballot: dict[str, Column]) -> Column:
        odds = F.lit(self.prior)
        for name, vote in ballot.items():
            w = self.weights[name]
            odds = odds + F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(w[0])
        return 1 / (1 + F.exp(-odds))


def fit_votes(
    patterns: dict[tuple[int, ...], int], rules: list[str], rounds: int = 50, misfires: float = 0.005
) -> VoteModel:
    """Estimates by expectation maximisation how far each rule's votes can be trusted.

    ``patterns`` counts the documents of each combination of votes. For each
    rule the fit estimates how often good and how often bad documents get each
    vote. It starts from the guess that documents with a bad vote are bad.
    ``misfires`` is what the rules' limits promise: no rule votes against more
    than that share of the good documents. No vote counts against what it
    says, and an abstention counts for little: at most a factor e in the odds.
    An empty corpus leaves even odds.
    """
    good = {p: 0.1 if -1 in p else 0.95 for p in patterns}
    total = sum(patterns.values())
    prior, weights = 0.0, [{1: 0.0, 0: 0.0, -1: 0.0} for _ in rules]
    for _ in range(rounds if total else 0):
        n_good = sum(n * good[p] for p, n in patterns.items())
        n_bad = total - n_good
        prior = math.log((n_good + 1) / (n_bad + 1))
        for r in range(len(rules)):
            for vote in (1, 0, -1):
                cast = [(n, good[p]) for p, n in patterns.items() if p[r] == vote]
                of_good = (sum(n * g for n, g in cast) + 0.01) / (n_good + 0.03)
                of_bad = (sum(n * (1 - g) for n, g in cast) + 0.01) / (n_bad + 0.03)
                if vote == 1:
                    weights[r][1] = max(0.0, math.log(of_good / of_bad))
                elif vote == 0:
                    weights[r][0] = min(1.0, max(-1.0, math.log(of_good / of_bad)))
                else:
                    weights[r][-1] = min(0.0, math.log(min(of_good, misfires) / of_bad))
        for p in patterns:
            odds = prior + sum(weights[r][v] for r, v in enumerate(p))
            good[p] = 1 / (1 + math.exp(-odds))
    return VoteModel(prior, dict(zip(rules, weights, strict=True)))


def learn_votes(measured: DataFrame, s: Column) -> VoteModel:
    """Fits the vote model to every row of ``measured``, whose signals are ``s``; failed texts have no say."""
    ballot = votes(s)
    rows = measured.where(~base_failed(s)).groupBy(*[v.alias(k) for k, v in ballot.items()]).count().collect()
    return fit_votes({tuple(r[k] for k in ballot): r["count"] for r in rows}, list(ballot))


def with_signals(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the signals as the struct column ``name``. The generator keeps later filters from measuring again."""
    return docs.select("*", F.explode(F.array(signals(docs[text]))).alias(name))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and is probably good, with their columns unchanged.

    Null and empty texts fail the base rules. Repeated rows are judged alike.
    The texts are measured twice, once to learn and once to decide, which
    costs less than moving them.
    """
    name = free_name(docs, "signals")
    measured = with_signals(docs, text, name)
    s = measured[name]
    model = learn_votes(measured, s)
    return measured.where(~base_failed(s) & (model.probability(votes(s)) >= 0.5)).drop(name)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its signals, each rule's vote, the probability of being good and the verdict.

    The measured signals, a few numbers a document, are written to the
    checkpoint folder and read back to learn and to decide.
    """
    from roadsight.session import cut_lineage

    measured = cut_lineage(with_signals(docs.select(id_col, text), text, "signals").select(id_col, "signals"))
    s = measured["signals"]
    ballot = votes(s)
    p = learn_votes(measured, s).probability(ballot)
    return measured.select(
        id_col,
        *[s[k].alias(k) for k in SIGNALS],
        *[v.alias(f"vote_{k}") for k, v in ballot.items()],
        p.alias("p_good"),
        base_failed(s).alias("base_failed"),
        (~base_failed(s) & (p >= 0.5)).alias("kept"),
    )
