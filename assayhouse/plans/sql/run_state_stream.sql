{{run_state}}
