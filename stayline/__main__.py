"""Entry point for ``python -m stayline`` and ``spark-submit stayline/__main__.py``."""

from stayline.cli import main

raise SystemExit(main())
