"""Entry point for ``python -m tastegraph`` and for ``spark-submit``."""

from tastegraph.cli import main

if __name__ == "__main__":
    main()
