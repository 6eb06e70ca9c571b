from roadspeed.cli import main

main()
