from tarmac.plans.tasks import main

main()
