from viewmart.cli import main

main()
