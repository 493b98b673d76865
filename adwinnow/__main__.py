from adwinnow.cli import main

main()
