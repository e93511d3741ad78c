"""Entry point for ``python -m spark_digest`` and for ``spark-submit``."""

from spark_digest.cli import main

if __name__ == "__main__":
    main()
