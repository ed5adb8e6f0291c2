"""Token ids as canonical length-limited Huffman codes, decoded by table.

Code lengths come from the counts of all ids by the package-merge method, so no code is
longer than the decoding table's index. Each document is a block of its own: its codes
start at a byte, and every 256 ids a checkpoint holds the bit offset, so a reader
decodes all stretches of a batch side by side.
"""

from __future__ import annotations

CODE_BITS = 20
STRETCH = 256


def code_lengths(counts, limit: int = CODE_BITS):
    """Optimal code length (at most ``limit``) of each symbol; 0 where the count is 0."""
    import numpy as np

    counts = np.asarray(counts, np.int64)
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used]
    levels, packages = [], single[:0]
    for _ in range(limit):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(single))  # which places hold a symbol, not a package
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for symbols in reversed(levels):
        n = int(symbols[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths):
    """Codes in order of length, then symbol; each is one more than the last, shifted."""
    import numpy as np

    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.int64(1) << (CODE_BITS - lengths[order].astype(np.int64))
    firsts = np.cumsum(spans) - spans
    codes[order] = firsts >> (CODE_BITS - lengths[order].astype(np.int64))
    return codes


def decoding_table(lengths):
    """Symbol and code length for every value of the next ``CODE_BITS`` bits."""
    import numpy as np

    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.int64(1) << (CODE_BITS - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << CODE_BITS, np.uint32), np.ones(1 << CODE_BITS, np.uint8)
    total = int(spans.sum())
    symbols[:total], sizes[:total] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbols, sizes


def encode_blocks(blocks: list, lengths, codes):
    """Bytes and checkpoints (bit offset of every 256th id) of each array of ids."""
    import numpy as np

    sizes = np.array([len(b) for b in blocks], np.int64)
    ids = np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    block_bits = ends[firsts[1:]] - ends[firsts[:-1]]
    block_bytes = (block_bits + 7) // 8
    starts = np.concatenate([[0], np.cumsum(block_bytes)])
    at = ends[:-1] + np.repeat(8 * starts[:-1] - ends[firsts[:-1]], sizes)
    # a code of up to 20 bits lies within the 4 bytes from its first byte on
    value = codes[ids].astype(np.uint32) << (32 - bits - (at & 7)).astype(np.uint32)
    out = np.zeros(int(starts[-1]) + 4, np.uint8)
    byte = at >> 3
    for k in range(4):
        part = (value >> np.uint32(24 - 8 * k)) & np.uint32(255)
        # codes share bytes but no bits, so a sum sets them all
        out += np.bincount(byte + k, weights=part, minlength=len(out)).astype(np.uint8)
    data = out.tobytes()
    payloads = [data[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    marks = [
        (at[a:b:STRETCH] - 8 * s).astype(np.int64)
        for a, b, s in zip(firsts[:-1], firsts[1:], starts[:-1], strict=True)
    ]
    return payloads, marks


def decode_blocks(payloads: list[bytes], marks: list, sizes: list[int], table):
    """The ids of each block; all stretches between checkpoints advance together."""
    import numpy as np

    symbols, widths = table
    data = np.frombuffer(b"".join(payloads) + bytes(4), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in payloads])]).astype(np.int64)
    firsts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    at = np.concatenate([np.asarray(m, np.int64) + 8 * s for m, s in zip(marks, starts, strict=False)] or [starts[:0]])
    place = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(firsts[:-1], firsts[1:], strict=True)] or [starts[:0]])
    stop = np.concatenate([np.minimum(np.arange(a, b, STRETCH) + STRETCH, b) for a, b in zip(firsts[:-1], firsts[1:], strict=True)] or [starts[:0]])
    order = np.argsort(place - stop, kind="stable")  # longest first, so the live ones are a prefix
    at, place, left = at[order], place[order], (stop - place)[order]
    out = np.empty(int(firsts[-1]), np.uint32)
    live = len(at)
    for step in range(int(left[0]) if live else 0):
        while left[live - 1] <= step:
            live -= 1
        bit = at[:live]
        byte = bit >> 3
        window = (
            (data[byte].astype(np.uint32) << np.uint32(24))
            | (data[byte + 1].astype(np.uint32) << np.uint32(16))
            | (data[byte + 2].astype(np.uint32) << np.uint32(8))
            | data[byte + 3]
        )
        window = (window >> (32 - CODE_BITS - (bit & 7)).astype(np.uint32)) & np.uint32((1 << CODE_BITS) - 1)
        out[place[:live] + step] = symbols[window]
        bit += widths[window]
    return [out[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
