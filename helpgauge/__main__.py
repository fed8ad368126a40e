"""Run the CLI with `python -m helpgauge`, or pass this file to `spark-submit`."""

from helpgauge.cli import main

if __name__ == "__main__":
    main()
