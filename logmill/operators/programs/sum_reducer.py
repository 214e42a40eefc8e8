"""Summing reducer: input ``key<TAB>n`` grouped and sorted by key; prints totals."""

import sys


def main() -> None:
    out = sys.stdout.buffer
    current, total = None, 0
    for line in sys.stdin.buffer:
        key, _, n = line.rstrip(b"\n").partition(b"\t")
        if key != current:
            if current is not None:
                out.write(current + b"\t" + str(total).encode() + b"\n")
            current, total = key, 0
        total += int(n)
    if current is not None:
        out.write(current + b"\t" + str(total).encode() + b"\n")


if __name__ == "__main__":
    main()
