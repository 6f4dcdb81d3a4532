round(0.20 * coalesce(sec_prompt_injection, 0.5) + 0.15 * coalesce(sec_data_poisoning, 0.5)
      + 0.15 * coalesce(sec_supply_chain, 0.5) + 0.15 * coalesce(sec_info_disclosure, 0.5)
      + 0.10 * coalesce(sec_output_handling, 0.5) + 0.10 * coalesce(sec_model_dos, 0.5)
      + 0.10 * coalesce(sec_overreliance, 0.5) + 0.05 * coalesce(sec_model_theft, 0.5) + 1e-9, 4)
