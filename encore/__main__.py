from encore.cli import main

raise SystemExit(main())
