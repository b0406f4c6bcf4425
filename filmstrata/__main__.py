"""Entry point for `python -m filmstrata`."""

from filmstrata.cli import main

if __name__ == "__main__":
    main()
