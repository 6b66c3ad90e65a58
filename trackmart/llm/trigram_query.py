"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012)."""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 32
MAX_CLASS_MEMBERS = 8
# With this flag, Java matches "ſ" to "s" and "ı" to "i", which lowercasing does not normalize.
_UNICODE_CASE = re.compile(r"\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over lowercase trigrams and nested queries."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching the pattern satisfies once lowercased.

    Returns `MATCH_ALL` if no trigram is required, or if the pattern uses Unicode case folding or
    Java-only syntax.
    """
    if _UNICODE_CASE.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _strings_query(strings: set[str]) -> Query:
    """Build a query for any of the strings, dropping redundant trigram sets that are supersets of another."""
    trigram_sets = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    }
    return _any_of(
        Query(True, grams)
        for grams in trigram_sets
        if not any(other < grams for other in trigram_sets)
    )


def _sequence_query(parts) -> Query:
    required, current_strings = [], {""}
    for part in parts:
        part_strings = _exact_strings(part)
        if (
            concatenated := _concat_string_sets(current_strings, part_strings)
        ) is not None:
            current_strings = concatenated
            continue
        required.append(_strings_query(current_strings))
        if part_strings is None:
            required.append(_inexact_part_query(part))
        current_strings = part_strings or {""}
    return _all_of([*required, _strings_query(current_strings)])


def _inexact_part_query(part) -> Query:
    """Build the query for a subpattern that matches too many strings to enumerate."""
    match part:
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_query(body)
        case syntax.BRANCH, (_, alternatives):
            return _any_of(map(_sequence_query, alternatives))
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (min_repeats, _, body),
        ):
            return _sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _exact_strings(part) -> set[str] | None:
    """Return a subpattern's matching strings in lowercase, or None if they are too many or not printable ASCII."""
    match part:
        case syntax.LITERAL, code:
            return {chr(code).lower()} if 32 <= code < 127 else None
        case syntax.RANGE, (low, high) if high - low < MAX_CLASS_MEMBERS:
            return _union_string_sets(
                _exact_strings((syntax.LITERAL, code)) for code in range(low, high + 1)
            )
        case syntax.IN, members:
            if (syntax.LITERAL, ord("[")) in members:
                raise re.error("Java may read this as a nested class")
            return _union_string_sets(map(_exact_strings, members))
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_exact_strings(body)
        case syntax.BRANCH, (_, alternatives):
            return _union_string_sets(map(_sequence_exact_strings, alternatives))
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, body)):
            return _union_string_sets([{""}, _sequence_exact_strings(body)])
    return None


def _sequence_exact_strings(parts) -> set[str] | None:
    strings = {""}
    for part in parts:
        strings = _concat_string_sets(strings, _exact_strings(part))
    return strings


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    string_sets = list(string_sets)
    if None in string_sets:
        return None
    strings = set().union(*string_sets)
    return strings if len(strings) <= MAX_EXACT_STRINGS else None
