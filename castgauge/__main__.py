"""Entry point for `python -m castgauge`."""

from castgauge.cli import main

if __name__ == "__main__":
    main()
