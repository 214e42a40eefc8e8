"""Word-count mapper: ``word<TAB>1`` per run of non-ASCII-white-space characters."""

import re
import sys

_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]+")


def main() -> None:
    out = sys.stdout.buffer
    for line in sys.stdin.buffer:
        for word in _SPACE.split(line):
            if word:
                out.write(word + b"\t1\n")


if __name__ == "__main__":
    main()
