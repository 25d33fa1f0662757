from isohyet.cli import main

raise SystemExit(main())
