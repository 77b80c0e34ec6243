from fungo.cli import main

raise SystemExit(main())
