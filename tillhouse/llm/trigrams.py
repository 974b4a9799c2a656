"""A trigram inverted index, with regex-derived queries for finding candidate documents.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is case-insensitive
and contains only ASCII trigrams, so a single index supports every pattern.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

_BLOCK_BITS = 6
_CHUNK_BYTES = 1024
_MAX_EXPANSIONS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms``, or an OR if ``either`` is set. Each term is a trigram or a subquery."""

    terms: tuple["TrigramQuery | str", ...]
    either: bool = False

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query. A query with no trigrams matches every document."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def documents(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a map of trigram to posting bitmap."""
        bitmaps = [
            (
                zeroifnull(postings[term])
                if isinstance(term, str)
                else term.documents(postings)
            )
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseOR(b) if self.either else a.bitwiseAND(b), bitmaps
        )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that is satisfied by every text matching ``pattern``.

    ``pattern`` must use only regex syntax common to Java and Python.
    """
    return _sequence_query(syntax.parse(pattern))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``members``), optionally limited to ``trigrams``.

    A block covers 64 consecutive document ids, and ``members`` is a bitmap of those containing the
    trigram. Persist the full index sorted by trigram to run new patterns without rescanning texts.
    """
    # Cast to binary: slicing a long text is constant time by byte offset, but not by character.
    normalized = lower(regexp_replace("text", r"[^\x00-\x7F]+", "?")).cast("binary")
    content, pos = col("content"), col("at")
    doc_trigrams = (
        docs.select(col("doc_id").cast("long"), normalized.alias("content"))
        .withColumn("at", _explode_positions(content, _CHUNK_BYTES))
        .select("doc_id", substring(content, pos, _CHUNK_BYTES + 2).alias("content"))
        .withColumn("at", _explode_positions(content, 1))
        .select("doc_id", substring(content, pos, 3).cast("string").alias("trigram"))
    )
    keep = (
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(*trigrams)
    )
    doc_bit = expr(f"shiftleft(1L, int(doc_id & {2**_BLOCK_BITS - 1}))")
    return (
        doc_trigrams.filter(keep & col("doc_id").isNotNull())
        .groupBy("trigram", shiftright("doc_id", _BLOCK_BITS).alias("block"))
        .agg(bit_or(doc_bit).alias("members"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any of ``queries``, with the matching query ``names``.

    Postings are intersected per block, so a trigram present in every document does not cause skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    match_bitmaps = array(
        *[query.documents(col("postings")) for query in queries.values()]
    )
    matched_names = [
        when(getbit(col("answers")[i], col("member")) == 1, name)
        for i, name in enumerate(queries)
    ]
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", match_bitmaps.alias("answers"))
        .withColumn("member", explode(F.sequence(lit(0), lit(2**_BLOCK_BITS - 1))))
        .select(
            (shiftleft("block", _BLOCK_BITS) + col("member")).alias("doc_id"),
            array_compact(array(*matched_names)).alias("names"),
        )
        .filter(size("names") > 0)
    )


def _explode_positions(content: Column, step: int) -> Column:
    last_pos = greatest(length(content) - 2, lit(1))
    return explode(F.sequence(lit(1), last_pos, lit(step)))


def _sequence_query(sequence) -> TrigramQuery:
    """Expand runs of regex nodes into small sets of literals, and recurse into the other nodes."""
    terms, run_literals = [], {""}
    for opcode, operand in sequence:
        literals = _expand_literals(opcode, operand)
        if extended := _cross_concat(run_literals, literals):
            run_literals = extended
            continue
        terms.append(_literals_query(run_literals))
        run_literals = literals or {""}
        if literals is None:
            terms.append(_subpattern_query(opcode, operand))
    terms.append(_literals_query(run_literals))
    return TrigramQuery(tuple(term for term in terms if term.trigrams()))


def _subpattern_query(opcode, operand) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _or_query([_sequence_query(branch) for branch in operand[1]])
    is_mandatory_repeat = (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[0] > 0
    )
    if opcode is syntax.SUBPATTERN or is_mandatory_repeat:
        return _sequence_query(operand[-1])
    return TrigramQuery(())


def _literals_query(literals: set[str]) -> TrigramQuery:
    trigrams = (
        tuple(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(literals)
    )
    return _or_query([TrigramQuery(terms) for terms in trigrams])


def _or_query(branches: list[TrigramQuery]) -> TrigramQuery:
    """Combine ``branches`` with OR. If any has no trigrams, the result matches every document."""
    all_constrained = all(branch.trigrams() for branch in branches)
    return (
        TrigramQuery(tuple(branches), either=True)
        if all_constrained
        else TrigramQuery(())
    )


def _expand_literals(opcode, operand) -> set[str] | None:
    """Return the lowercase strings a regex node can match, or None if not cheaply enumerable."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        branches = [operand[-1]]
    elif opcode is syntax.BRANCH:
        branches = operand[1]
    elif opcode is syntax.IN:
        branches = [[member] for member in operand]
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[1] == 1:
        branches = [operand[-1]] if operand[0] else [operand[-1], []]
    else:
        return None
    expanded = [
        reduce(_cross_concat, (_expand_literals(*node) for node in b), {""})
        for b in branches
    ]
    return set().union(*expanded) if all(expanded) else None


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
