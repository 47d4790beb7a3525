from reviewlake.cli import main

main()
