-- uses: training_table_build
SELECT * FROM training_table_build
