"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

Strings are processed right to left. Each step inserts the next suffix of every string into the sorted
order and updates the longest common prefix (LCP) values of its neighbours (Bauer, Cox and Rosone, 2013;
Cox, Garofalo, Rosone and Sciortino, 2016). Each Spark task runs this on the buckets assigned to it.
"""

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem

# Each row is a 16-bit cell: the high byte is the LCP with the previous row, and the low byte is the symbol
# preceding its suffix. SENTINEL is a placeholder until that symbol is inserted, so no string may contain it.
CELL_DTYPE = np.dtype(np.uint16)
SENTINEL = 0xFF
MAX_LENGTH = 255

# Number of columns inserted per pass, between reading a table from one file and writing it to the next.
COLUMNS_PER_PASS = 16


class CollectionBwt:
    """Incremental BWT builder for strings of up to ``MAX_LENGTH`` bytes.

    Tracks the row of each string's longest suffix inserted so far. The table starts with the empty
    suffixes, in input order, and ends with a terminator row.
    """

    def __init__(self, strings: list[bytes]) -> None:
        self.count = len(strings)
        self.width = max(map(len, strings))
        if self.width > MAX_LENGTH:
            raise ValueError(
                f"a string of {self.width} bytes overflows the table of common prefixes"
            )
        padded = b"".join(
            string.ljust(self.width, bytes([SENTINEL])) for string in strings
        )
        self.columns = (
            np.frombuffer(padded, np.uint8).reshape(self.count, self.width).T.copy()
        )
        self.rows = np.arange(self.count)
        self.size = self.count + 1

    def empty_table(self) -> np.ndarray:
        return np.full(self.count + 1, SENTINEL, CELL_DTYPE)

    def insert_column(self, cells: np.ndarray, column: int) -> np.ndarray:
        """Return the table with the suffixes starting at ``column`` inserted. ``cells`` must cover all later columns."""
        string_ids = np.flatnonzero(self.columns[column] != SENTINEL)
        rows = self.rows[string_ids]
        symbols = self.columns[column, string_ids]
        cells[rows] = cells[rows] & 0xFF00 | symbols

        # LF mapping: the k-th occurrence of a symbol maps to the k-th suffix that starts with it.
        bwt = cells.astype(np.uint8)
        symbol_order = np.argsort(bwt, kind="stable")
        is_extended = np.zeros(self.size, bool)
        is_extended[rows] = True
        ranks = np.flatnonzero(is_extended.take(symbol_order))
        lf_mapping = np.empty(self.size, np.int32)
        lf_mapping[symbol_order[ranks]] = self.count + ranks
        self.rows[string_ids] = lf_mapping[rows]

        self.size += len(string_ids)
        new_cells = np.full(self.size, SENTINEL, CELL_DTYPE)
        is_existing = np.ones(self.size, bool)
        is_existing[self.count + ranks] = False
        new_cells[is_existing] = cells

        # For adjacent suffixes with the same first symbol, the LCP is 1 plus the LCP of their remainders.
        changed_ranks = np.concatenate(
            [ranks, ranks[is_existing[self.count + ranks + 1]] + 1]
        )
        prev_rows = symbol_order[changed_ranks - 1]
        curr_rows = symbol_order[changed_ranks]
        is_same_symbol = bwt[prev_rows] == bwt[curr_rows]
        target_rows = self.count + changed_ranks[is_same_symbol]
        lcp_bits = (
            _range_minima(
                cells, prev_rows[is_same_symbol] + 1, curr_rows[is_same_symbol] + 1
            )
            & 0xFF00
        )
        new_cells[target_rows] = lcp_bits + 0x100 | new_cells[target_rows] & 0xFF
        return new_cells

    def longest_repeats(self, cells: np.ndarray) -> np.ndarray:
        """Return each suffix's maximum LCP with any other in the completed table, indexed by string and offset."""
        lcp = (cells >> 8).astype(np.uint8)
        max_lcp = np.maximum(lcp[:-1], lcp[1:])
        next_suffix = np.concatenate(
            [np.arange(self.count), np.argsort(cells.astype(np.uint8), kind="stable")]
        )
        repeat_lengths = np.empty((self.width, self.count), np.uint8)
        rows = self.rows
        for column in repeat_lengths:
            column[:], rows = max_lcp[rows], next_suffix[rows]
        return repeat_lengths.T


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are reduced right to left to avoid scanning the gaps between them."""
    minima = values[starts]
    wide_ranges = np.flatnonzero(stops - starts > 1)
    wide_ranges = wide_ranges[np.argsort(-starts[wide_ranges])]
    minima[wide_ranges] = np.minimum.reduceat(
        values, np.column_stack([starts[wide_ranges], stops[wide_ranges]]).ravel()
    )[::2]
    return minima


def longest_repeats(
    collections: list[CollectionBwt], folder_uri: str
) -> Iterator[np.ndarray]:
    """Build the table for each of ``collections`` and yield its :meth:`CollectionBwt.longest_repeats`.

    Only one table is held in memory at a time. Each pass reads the previous pass's file and writes a new
    one, both sequentially. File names are unique per call, so a retried task starts from scratch.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    path_prefix = f"{folder}/{uuid.uuid4().hex}"
    current_path = f"{path_prefix}-start"
    with fs.open_output_stream(current_path) as sink:
        for collection in collections:
            sink.write(collection.empty_table())

    for start in reversed(
        range(0, max(collection.width for collection in collections), COLUMNS_PER_PASS)
    ):
        previous_path = current_path
        current_path = f"{path_prefix}-{start}"
        with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
            current_path
        ) as sink:
            for collection in collections:
                cells = np.frombuffer(
                    source.read(collection.size * CELL_DTYPE.itemsize), CELL_DTYPE
                ).copy()
                for column in reversed(
                    range(start, min(start + COLUMNS_PER_PASS, collection.width))
                ):
                    cells = collection.insert_column(cells, column)
                sink.write(cells)
        fs.delete_file(previous_path)

    with fs.open_input_stream(current_path) as source:
        for collection in collections:
            yield collection.longest_repeats(
                np.frombuffer(
                    source.read(collection.size * CELL_DTYPE.itemsize), CELL_DTYPE
                )
            )
    fs.delete_file(current_path)
