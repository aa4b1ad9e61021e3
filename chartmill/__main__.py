"""Run with `python -m chartmill`, or pass this file to spark-submit."""

from chartmill.cli import main

main()
