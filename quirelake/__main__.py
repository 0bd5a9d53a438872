"""CLI entry point for `python -m quirelake` and `spark-submit quirelake/__main__.py`."""

from quirelake.cli import main

main()
