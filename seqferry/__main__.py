from seqferry.cli import main

raise SystemExit(main())
