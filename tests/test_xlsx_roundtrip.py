"""Round trip of random grids through real .xlsx bytes and the decoder (cell
contents are made up for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rostra.sources.xlsx import Workbook, render_number
from tests.xlsx_writer import workbook

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=12)
CELL = st.one_of(
    st.none(),
    TEXT,
    st.tuples(st.just("inline"), TEXT),
    st.tuples(st.just("rich"), st.lists(TEXT, min_size=1, max_size=3)),
    st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
GRID = st.lists(st.lists(CELL, max_size=16), min_size=1, max_size=8)


def expected(cell):
    if cell is None:
        return None
    if isinstance(cell, tuple):
        return cell[1] if cell[0] == "inline" else "".join(cell[1])
    if isinstance(cell, (int, float)):
        return render_number(repr(cell) if isinstance(cell, float) else str(cell))
    return cell


@settings(max_examples=150, deadline=None)
@given(GRID)
def test_grid_round_trip(grid):
    rows = list(Workbook(workbook([("Sheet", grid)])).rows())
    want = []
    for r, cells in enumerate(grid, start=1):
        out = [expected(c) for c in cells[:14]] + [None] * (14 - min(len(cells), 14))
        want.append((r, [None if v == "" else v for v in out]))
    assert rows == want


def test_whole_numbers_drop_the_decimal_part():
    assert [render_number(v) for v in ["12", "12.0", "7.5", "1E2", "-0", "3000000000"]] == [
        "12", "12", "7.5", "100", "0", "3000000000"]
