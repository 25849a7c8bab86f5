from cabrank.cli import main

main()
