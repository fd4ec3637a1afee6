"""Entry point for `python -m wagemill` and for spark-submit."""

from wagemill.cli import main

if __name__ == "__main__":
    main()
