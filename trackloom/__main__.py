from trackloom.cli import main

raise SystemExit(main())
