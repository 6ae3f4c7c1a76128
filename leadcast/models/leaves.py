"""Finding a row's leaf in every tree of a model, with a few table lookups in the JVM.

The leaf indexes of all trees are packed side by side into 64-bit words, one bit per split. The
values of a number or a categorical fall into a few *cases*, within each of which its splits all
come out alike, so it costs one lookup per word however many splits test it. Rates start out as 0,
and only those that a session has *flip* any bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.config import RATE_FAMILIES
from leadcast.features.vocabulary import Feature, rate_key
from leadcast.functions.events import filled
from leadcast.functions.literals import look_up, sql_array
from leadcast.models.trees import CATEGORY, NUMERIC, Split, Tree, TreeModel
from leadcast.schemas import INT, STRING, require_columns, build_schema

_BITS_PER_WORD = 63

# Whole-stage code generation would put all trees into one method, too long for the JVM to compile
# to machine code. It passes over any projection that holds a lambda, which is then generated as
# many short methods and runs several times as fast.
_ZERO_WITH_LAMBDA = "aggregate(array(0D), 0D, (sum, zero) -> sum + zero)"

# For each split on one input, the packed bits that are set when it holds.
SplitBits = dict[Split, int]


class LeafFinder:
    """The expressions for one model.

    Args:
        name: Keeps this model's working columns apart from another's in the same table.
    """

    def __init__(self, model: TreeModel, name: str = "score"):
        self.model = model
        self.name = name
        self._first_bit, bit_count = _assign_bit_offsets(model.trees)
        self._word_numbers = range(bit_count // _BITS_PER_WORD + 1)

        bits: dict[Feature, SplitBits] = defaultdict(lambda: defaultdict(int))
        for tree, first in self._first_bit.items():
            for bit, split in enumerate(tree.splits, first):
                bits[split.feature][split] |= 1 << bit
        self._rate_bits = {
            f: own for f, own in bits.items() if f.family in RATE_FAMILIES
        }
        self._cases = {
            self._column("case", at): _CASE_BUILDERS[feature.family](feature.name, own)
            for at, (feature, own) in enumerate(bits.items())
            if feature.family in _CASE_BUILDERS
        }

    def locate(self, features: DataFrame) -> DataFrame:
        """All three steps below at once, for a feature table."""
        return self.with_leaves(self.with_flips(self.with_cases(features)))

    def with_cases(self, rows: DataFrame) -> DataFrame:
        """Add the case of each tested number and categorical."""
        expected = {
            **dict.fromkeys(self.model.columns(NUMERIC), INT),
            **dict.fromkeys(self.model.columns(CATEGORY), STRING),
        }
        require_columns(rows, "features", build_schema(**expected))
        return rows.withColumns({name: case for name, (case, _) in self._cases.items()})

    def with_flips(self, rows: DataFrame) -> DataFrame:
        """Add the bits of the splits that ``rates`` decides otherwise than zeros would."""
        if not self._rate_bits:
            return rows
        splits = {
            feature.key: [
                {"border": s.border, "words": self._words(b)} for s, b in bits.items()
            ]
            for feature, bits in self._rate_bits.items()
        }

        def flipped(entry: Column) -> Column:
            ddl = "array<struct<border: double, words: array<bigint>>>"
            own = look_up(splits, rate_key(entry), ddl)
            return F.filter(
                own, lambda s: (s["border"] < entry["rate"]) != (s["border"] < 0)
            )

        words = (
            f"aggregate(_flipped, 0L, (word, split) -> word ^ split.words[{at}])"
            f" AS {self._column('flips', at)}"
            for at in self._word_numbers
        )
        listed = F.flatten(F.array_compact(F.transform("rates", flipped)))
        return (
            rows.withColumn("_flipped", listed).selectExpr("*", *words).drop("_flipped")
        )

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add the packed leaf indexes, from the cases and the flips; null flips are none."""
        with_zero_rates = sum(
            own
            for bits in self._rate_bits.values()
            for split, own in bits.items()
            if split.holds_when_blank
        )
        words = []
        for at in self._word_numbers:
            terms = [f"{self._words(with_zero_rates)[at]}L"]
            if self._rate_bits:
                terms.append(f"coalesce({self._column('flips', at)}, 0L)")
            for name, (_, bits_by_case) in self._cases.items():
                table = [self._words(bits)[at] for bits in bits_by_case]
                if any(table):
                    terms.append(f"{sql_array(table, 'BIGINT')}[{name}]")
            if at == 0:
                terms.append(f"bigint({_ZERO_WITH_LAMBDA})")
            words.append(f"{' ^ '.join(terms)} AS {self._column('word', at)}")
        return rows.selectExpr("*", *words)

    def total(self, tables: Iterable[tuple[Tree, Sequence[float]]]) -> str:
        """SQL for a sum of values, each taken from a table at the row's leaf in a tree."""
        terms = []
        for tree, values in tables:
            word, shift = divmod(self._first_bit[tree], _BITS_PER_WORD)
            leaf = f"shiftright({self._column('word', word)}, {shift}) & {len(values) - 1}L"
            terms.append(f"{sql_array(values, 'DOUBLE')}[{leaf}]")
        return _balanced_sum(terms or ["0D"])

    def raw_score(self) -> str:
        """SQL for the sum of the model's trees."""
        return f"{self.total((t, t.leaves) for t in self.model.trees)} + {_ZERO_WITH_LAMBDA}"

    def _column(self, kind: str, number: int) -> str:
        return f"_{self.name}_{kind}_{number}"

    def _words(self, bits: int) -> list[int]:
        full = (1 << _BITS_PER_WORD) - 1
        return [(bits >> at * _BITS_PER_WORD) & full for at in self._word_numbers]


def _assign_bit_offsets(trees: Sequence[Tree]) -> tuple[dict[Tree, int], int]:
    """Each tree's first bit, such that no tree spans two words, and the number of bits used."""
    first_bit, used = {}, 0
    for tree in dict.fromkeys(trees):
        if used % _BITS_PER_WORD + len(tree.splits) > _BITS_PER_WORD:
            used += -used % _BITS_PER_WORD
        first_bit[tree] = used
        used += len(tree.splits)
    return first_bit, used


def _category_cases(column: str, bits: SplitBits) -> tuple[Column, list[int]]:
    """A value's case and each case's bits. Case 0 is for the values that no split lists."""
    by_level: dict[str, int] = defaultdict(int)
    for split, own in bits.items():
        for level in split.levels:
            by_level[level] |= own
    cases = {own: at for at, own in enumerate(dict.fromkeys([0, *by_level.values()]))}
    case = look_up(
        {level: cases[own] for level, own in by_level.items()}, filled(column), "int"
    )
    return F.coalesce(case, F.lit(0)), list(cases)


def _numeric_cases(column: str, bits: SplitBits) -> tuple[Column, list[int]]:
    """A number's case, which is how many borders it exceeds, and each case's bits."""
    rising = sorted(bits, key=lambda split: split.border)
    borders = sql_array((split.border for split in rising), "DOUBLE")
    case = F.expr(f"size(filter({borders}, border -> `{column}` > border))")
    return case, [
        sum(bits[split] for split in rising[:count]) for count in range(len(rising) + 1)
    ]


_CASE_BUILDERS = {CATEGORY: _category_cases, NUMERIC: _numeric_cases}


def _balanced_sum(terms: Sequence[str]) -> str:
    """A sum nested by halves; a chain of hundreds of additions would exhaust the JVM's stack."""
    if len(terms) == 1:
        return terms[0]
    half = len(terms) // 2
    return f"({_balanced_sum(terms[:half])} + {_balanced_sum(terms[half:])})"
