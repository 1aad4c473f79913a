"""SQL expression builders that locate matches in a text in near-linear time, without a shuffle.

Spark has no built-in for the offsets of all matches or for a cumulative sum over an array, and its
`substring` scans from the start of the text. Long texts with many matches need the workarounds
in this module.
"""

_BLOCK_CHARS = 256


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(function: str, values: str) -> str:
    """Build SQL for a stride-doubling prefix scan of a named array with an associative function."""
    strides = f"transform(sequence(0, int(log2(size({values}) + 1))), power -> shiftleft(1, power))"
    step = f"(total, n) -> if(n < stride, total, {function}(total, totals[n - stride]))"
    return (
        f"aggregate({strides}, {values}, (totals, stride) -> transform(totals, {step}))"
    )


def find_regex_matches(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches as (`value`, `start`, `end`) structs."""
    gaps = f"slice(split({text}, r'{pattern}', -1), 1, size(hits))"
    offset_deltas = f"zip_with(hits, {gaps}, (hit, gap) -> length(gap) + length(hit))"
    end_offsets = let("steps", offset_deltas, prefix_scan("try_add", "steps"))
    span = "struct(hit AS value, stop - length(hit) AS start, stop AS end)"
    spans = f"if(size(hits) = 0, array(), zip_with(hits, {end_offsets}, (hit, stop) -> {span}))"
    return let("hits", f"regexp_extract_all({text}, r'{pattern}', 0)", spans)


def split_into_blocks(text: str) -> str:
    """Build SQL to split a text into short blocks, for random access by `substring_from_blocks`."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_BLOCK_CHARS}}}', 0)"


def substring_from_blocks(blocks: str, start: str, end: str) -> str:
    """Build SQL to extract code points [`start`, `end`) from the output of `split_into_blocks`.

    The substring is empty if `end` is before `start`.
    """
    length = f"greatest(({end}) - ({start}), 0)"
    first_block = f"int(({start}) / {_BLOCK_CHARS}) + 1"
    num_blocks = f"int({length} / {_BLOCK_CHARS}) + 2"
    block_slice = f"slice({blocks}, {first_block}, {num_blocks})"
    return f"substring(concat_ws('', {block_slice}), ({start}) % {_BLOCK_CHARS} + 1, {length})"
